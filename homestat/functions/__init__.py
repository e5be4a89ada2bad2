"""Column builders shared by the operators."""

from homestat.functions.text import (
    MISSING_TOKENS,
    WHITESPACE_CHARS,
    missing_to_null,
    parse_date,
    parse_number,
    strip_whitespace,
)
from homestat.functions.numeric import clip, inverse, nan_to_null, ratio, sign_of_change

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE_CHARS",
    "clip",
    "inverse",
    "missing_to_null",
    "nan_to_null",
    "parse_date",
    "parse_number",
    "ratio",
    "sign_of_change",
    "strip_whitespace",
]
