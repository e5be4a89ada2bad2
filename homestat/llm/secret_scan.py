"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of a file is named by the SHA-256 of its text. The ledger is a
Parquet table of the blobs scanned so far, one row per blob and rule version.
A run scans only the pairs that are missing, appends them, and joins the
findings back to every path that holds the blob. Everything is built from
Spark's own functions.

Defined results: a null text is the empty blob and has no findings; repeated
rows and copies each get the findings of their blob; other columns pass
through, but for those named as the two that are added; an empty table gives no
rows. A stopped run leaves whole ledger rows or none, and its repetition
scans what is missing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.session import path_exists, table_path, work_dir

LEDGER_SCHEMA = "blob_id string, findings array<struct<start: int, rule: int, end: int>>, rule_version string"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one group of a match.

    ``needs`` is text that every match contains; texts without it are not searched.
    """

    name: str
    pattern: str
    group: int = 0
    least_length: int = 1
    needs: str = ""


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", needs="AKIA"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: What may stand before a line of a key: line ends, also escaped ones, and marks of quotes, comments, lists and code.
_MARGIN = r"""(?:\\[nrt]|[\s>#*|"',;+-])*+"""
#: From the first line of a key through its last; without a last line, through all lines that can belong to the key.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:(?>[\s\S]*?-{5,})END [A-Z ]{0,40}PRIVATE KEY-----|"
    rf"(?:{_MARGIN}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_MARGIN}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"(?:{_MARGIN}[A-Za-z0-9+/=]{{1,15}}+(?=[\r\n\\\"']|\z))?)"
)
EXTRA_RULES = (
    Rule("private_key", PRIVATE_KEY, needs="PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@", needs="://"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", needs="eyJ"),
    Rule("git_host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", needs="gh"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", needs="xox"),
)
RULES = BASE_RULES + EXTRA_RULES


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A name for a set of rules that changes whenever one of them does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of each ``blob_id`` and ``text``: start, end (exclusive, in code points) and index of the rule.

    Spark has no function for the places of all matches. Splitting the text by
    the same pattern gives the stretches between them, and the running sum of
    lengths gives the places.
    """
    found = blobs
    for i, rule in enumerate(rules):
        matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        found = found.withColumn(f"_m{i}", F.when(F.col("text").contains(rule.needs), matches) if rule.needs else matches)
    spans = []
    for i, rule in enumerate(rules):
        matched = F.when(F.size(f"_m{i}") > 0, F.col(f"_m{i}"))
        gaps = F.when(matched.isNotNull(), F.split("text", rule.pattern, -1))
        tested = F.when(matched.isNotNull(), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))) if rule.group else matched
        found = found.withColumn(
            f"_m{i}",
            F.zip_with(
                F.slice(gaps, 1, F.size(matched)),
                F.arrays_zip(matched.alias("match"), tested.alias("tested")),
                lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["match"]).alias("length"), F.length(m["tested"]).alias("tested")),
            ),
        )
        spans.append(_places(F.col(f"_m{i}"), i, rule.least_length))
    return found.select("blob_id", F.array_sort(F.concat(*spans)).alias("findings"))


def _places(matches: Column, rule: int, least_length: int) -> Column:
    """Turn gaps and lengths into places, and drop the matches that are too short."""
    none = F.array().cast("array<struct<start: int, rule: int, end: int>>")

    def step(state, m):
        start = state["at"] + m["gap"]
        end = start + m["length"]
        span = F.struct(start.alias("start"), F.lit(rule).alias("rule"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(m["tested"] >= least_length, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.coalesce(placed, none)


def scan_versions(versions: DataFrame, ledger_path: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date and return the versions, text replaced by ``blob_id`` and ``findings``."""
    spark, version = versions.sparkSession, rule_version(rules)
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob_id = F.sha2(text, 256)
    unseen = versions.select(blob_id.alias("blob_id"), text.alias("text"))
    if path_exists(spark, ledger_path):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rule_version") == version)
        unseen = unseen.join(seen.select("blob_id"), "blob_id", "left_anti")
    scanned = find_secrets(unseen.dropDuplicates(["blob_id"]), rules)
    scanned.withColumn("rule_version", F.lit(version)).write.mode("append").partitionBy("rule_version").parquet(ledger_path)

    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rule_version") == version)
    # Only blobs with findings travel; every other blob of the versions is known to have none.
    found = ledger.where(F.size("findings") > 0).select("blob_id", "findings")
    passed = [F.col(c) for c in versions.columns if c not in (text_col, "blob_id", "findings")]
    none = F.array().cast("array<struct<start: int, rule: int, end: int>>")
    return versions.select(*passed, blob_id.alias("blob_id")).join(found, "blob_id", "left").withColumn("findings", F.coalesce("findings", none))


def span_list(findings: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(r.name) for r in rules])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(names, f["rule"]), f["start"], f["end"])), ",")


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """The text with a mark in place of each finding; findings that overlap share one."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state, f):
        before = F.array(F.substring(text, state["at"] + 1, f["start"] - state["at"]), F.lit(mark))
        parts = F.when(f["start"] >= state["at"], F.concat(state["parts"], before)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"), parts.alias("parts"))

    def join(state):
        return F.array_join(F.array_append(state["parts"], F.substring(text, state["at"] + 1, F.length(text))), "")

    return F.when(F.size(findings) > 0, F.aggregate(findings, state, step, join)).otherwise(text)


def find_document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are.

    With the ledger of former runs, only blobs that it lacks are scanned;
    without one, a new ledger is begun.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scanned = scan_versions(docs, ledger_path or work_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["rule"] < len(BASE_RULES))
    rule_of = F.col("findings.rule")
    counts = [(F.size(rule_of) - F.size(F.array_remove(rule_of, i))).cast("long").alias(f"n_{r.name}") for i, r in enumerate(BASE_RULES)]
    return scanned.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"))
