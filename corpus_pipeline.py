"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, as a written table, and
returns documents with the same columns; the last returns where each piece of
text lies in the training sequences. Every stage reads whole texts and learns,
where it learns, from its own input. Columns that no stage knows pass through as
one, so their names cannot clash with those that the operators use.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm import language_id, minhash_dedup, secret_scan, sequence_packing, source_mixing
from homestat.session import materialize, table_path, work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def carrying_other_columns(stage: Stage) -> Stage:
    """The stage, with all columns but those of documents put into one while it runs."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
        if not others:
            return stage(spark, docs, data_dir)
        known = [c for c in docs.columns if c in DOCUMENT_COLUMNS]
        result = stage(spark, docs.select(*known, F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns")), data_dir)
        return result.select(*[F.col(c if c in known else f"other_columns.`{c}`").alias(c) for c in docs.columns])

    return run_stage


@carrying_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found, and drop documents without any letter.

    Without labelled texts no language can be learned, and ``lang`` stays as it is.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.predict_language(spark, model, F.col("text")))
    kept = found.where(F.col("_found.lang_pred") != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


@carrying_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles.

    Rows that repeat an id are one document. The ids to drop and the repeated
    ids are written first, so Spark knows their sizes and moves the texts only
    if these tables are too large to send to every task.
    """
    groups = materialize(minhash_dedup.near_duplicates(docs), "groups")
    dropped = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), "dropped")
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = materialize(repeated, "repeated")
    once = docs.join(repeated, "doc_id", "left_anti").join(dropped, "doc_id", "left_anti")
    more = docs.join(repeated, "doc_id", "left_semi").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return once.unionByName(more).select(*docs.columns)


@carrying_other_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret in the texts; no document is dropped.

    The scanner replaces the text by its findings, so the text travels under another name.
    """
    scanned = secret_scan.scan_versions(docs.withColumn("_whole", F.col("text")), work_dir(spark, "secret-ledger"))
    clean = scanned.withColumn("text", secret_scan.redact(F.col("_whole"), F.col("findings")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@carrying_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, and lose none."""
    return source_mixing.mix_sources(docs, max_repeats=source_mixing.MAX_REPEATS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    pieces = sequence_packing.tokenize_pieces(docs.select("doc_id", "text"), sequence_packing.default_tokenizer())
    return sequence_packing.pack_pieces(materialize(pieces.drop("ids"), "pieces"))


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
