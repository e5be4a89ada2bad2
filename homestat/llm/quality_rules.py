"""Text quality rules kept as a ledger of failure bits and measurements.

Every text is measured once. The ledger holds one bit for each rule that it
fails, so changing which rules count is a bitwise comparison over a narrow
table, not another pass over the texts.

Defined results: a null or empty text has no words, measures 0 everywhere and
fails ``too_short`` alone. Columns of the input other than the text pass
through, so none of them may bear the name of a ledger column. An empty table
gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.session import table_path

WINDOW_WORDS = 8

#: Each rule's bit and the condition, over the measurements, under which a text fails it.
RULES = {
    "too_short": (1, "n_words < 20"),
    "repeated_passages": (2, "100 * n_repeat_words > 30 * n_words"),
    "repeated_lines": (4, "2 * n_dup_lines > n_lines"),
    "mostly_symbols": (8, "2 * n_symbols > n_words"),
    "odd_word_length": (16, "n_words > 0 and (word_chars < 2 * n_words or word_chars > 20 * n_words)"),
}


@dataclass(frozen=True)
class Policy:
    """A version of the decision: the rules that reject a text."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULES[name][0] for name in self.rules)


BASE_POLICY = Policy("base", ("too_short", "repeated_passages"))
DEFAULT_POLICY = Policy("default", tuple(RULES))


def build_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its measurements and the bits of the rules it fails (``failed_rules``).

    Repeated passages are found by hashing every run of eight words; the hashes
    are sorted only for texts in which some hash occurs twice.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = [F.col(c) for c in docs.columns if c != text_col]
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    passed = [c for c in docs.columns if c != text_col]
    split = docs.select(*kept, F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_lines"), words.alias("_words"))
    measures = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    measured = split.select(
        *passed,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_runs"),
    )
    # Doubling: a hash of two neighbouring runs stands for a run twice as long.
    length = 1
    while length < WINDOW_WORDS:
        count = F.greatest(F.size("_runs") - length, F.lit(0))
        paired = F.zip_with(F.slice("_runs", 1, count), F.slice("_runs", length + 1, count), lambda a, b: F.xxhash64(a, b))
        measured = measured.select(*passed, *measures, paired.alias("_runs"))
        length *= 2
    repeats = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.col("_runs"))
    ordered = F.array_sort(F.transform(repeats, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    measured = measured.select(*passed, *measures, ordered.alias("_runs"))
    size = F.size("_runs")
    same_as_next = F.zip_with(F.slice("_runs", 1, size - 1), F.slice("_runs", 2, size - 1), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(same_as_next, lambda pair: pair.isNotNull()))))
    measured = measured.select(*passed, *measures, starts.alias("_starts"))
    # Each repeated run adds the words up to the next one's start, eight at most.
    steps = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")), lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    ledger = measured.select(*passed, *measures, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = " | ".join(f"if({condition}, {bit}L, 0L)" for bit, condition in RULES.values())
    return ledger.withColumn("failed_rules", F.expr(failed))


def passes(policy: Policy, failed_rules: str = "failed_rules"):
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: texts it rejects, and texts that only it rejects.

    Counting distinct bit patterns first leaves at most 2 ** (number of rules)
    rows, whatever the size of the ledger. An empty ledger gives zeros.
    """
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    sums = []
    for name in policy.rules:
        bit = RULES[name][0]
        has, alone = F.col("bits").bitwiseAND(F.lit(bit)) != 0, F.col("bits") == bit
        sums.append(
            F.struct(
                F.lit(policy.version).alias("policy"),
                F.lit(name).alias("rule"),
                F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("n_rejected"),
                F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("n_rejected_by_it_alone"),
            )
        )
    return patterns.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document and whether the default policy keeps it."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return build_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(DEFAULT_POLICY).alias("kept"),
        "failed_rules",
    )
