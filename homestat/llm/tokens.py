"""Tokenizing whole text columns, each distinct piece of a word only once for each worker.

The pieces are cut where a byte-level tokenizer cuts too: at white space, and
between letters and ASCII marks. Most of a text is then a lookup by hash.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from homestat.llm.textbytes import WHITE_SPACE, word_hashes

#: Distinct pieces that a worker remembers, at some 40 bytes each; a full memory starts afresh, which changes no result.
MEMORY_PIECES = 1_000_000

#: Pieces that the tokenizer's pattern leaves whole: letters without a mark of their own, or ASCII marks but the apostrophe.
_WHOLE = re.compile(r"[a-zß-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")

_LETTER, _MARK, _BLANK = 1, 2, 4
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) != "'"]] = _MARK
_KIND[list(WHITE_SPACE)] = _BLANK


def _byte_signs() -> dict[int, int]:
    """The printable sign that byte-level vocabularies use for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of the pieces, and the n + 1 document offsets into them.

    Letters are those of ASCII and Latin-1; only they are lower-cased here.
    """
    kind = _KIND[data]
    lowered = data + np.uint8(32) * ((data >= ord("A")) & (data <= ord("Z")))
    lead = np.flatnonzero(data[:-1] == 0xC3)
    second = data[lead + 1]
    latin = (second != 0x97) & (second != 0xB7)
    lowered[lead[latin & (second <= 0x9E)] + 1] += 32
    kind[lead[latin]] = _LETTER
    kind[lead[latin] + 1] = _LETTER
    solid = kind != _BLANK
    first = solid.copy()
    first[1:] &= (kind[:-1] == _BLANK) | (kind[1:] | kind[:-1] == _LETTER | _MARK)
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    closed = ~solid
    closed[cuts] = True
    closed |= first
    stops = np.append(np.flatnonzero(closed), len(data))
    return lowered, starts, stops[np.searchsorted(stops, starts, side="right")], np.searchsorted(starts, offsets)


class WordTokenizer:
    """Token ids of texts, for byte-level tokenizers that lower-case and cut words between letters and marks."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._signs = _byte_signs()
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)  # ascending
        self._codes = np.zeros(0, np.int64)
        self._firsts = np.zeros(1, np.int64)  # by code, the first of the piece's ids
        self._ids = np.zeros(0, np.uint32)

    def _piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if _WHOLE.fullmatch(text):
            return [t.id for t in self._model.tokenize(text if text.isascii() else piece.decode("latin-1").translate(self._signs))]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in one array, and the n + 1 offsets of the documents in it.

        Pieces are told apart by their 64-bit hashes. Special tokens may span
        pieces, so documents that hold one are encoded whole.
        """
        raw = data.tobytes()
        if any(token in raw for token in self._special):
            each = [self._tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            return np.fromiter(chain.from_iterable(each), np.uint32), np.concatenate([[0], np.cumsum([len(ids) for ids in each])])
        data, starts, ends, firsts = cut_pieces(data, offsets)
        hashes, example, piece = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > MEMORY_PIECES:
            self._forget()
        places = np.searchsorted(self._hashes, hashes)
        unknown = np.ones(len(hashes), dtype=bool)
        inside = places < len(self._hashes)
        unknown[inside] = self._hashes[places[inside]] != hashes[inside]
        if unknown.any():
            raw, new = data.tobytes(), example[unknown]
            new = [self._piece(raw[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            codes = np.arange(len(new)) + len(self._firsts) - 1
            self._firsts = np.concatenate([self._firsts, self._firsts[-1] + np.cumsum([len(ids) for ids in new])])
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(new), np.uint32)])
            self._codes = np.insert(self._codes, places[unknown], codes)
            self._hashes = np.insert(self._hashes, places[unknown], hashes[unknown])
            places = np.searchsorted(self._hashes, hashes)
        codes = self._codes[places][piece] if len(hashes) else np.zeros(0, np.int64)
        lengths = self._firsts[codes + 1] - self._firsts[codes]
        place = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(self._firsts[codes] - place[:-1], lengths) + np.arange(place[-1])]
        return ids, place[firsts]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's own tokenizer for a definition in JSON."""
    return WordTokenizer(definition)
