"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, per language, in the tasks
that read it; only the sums, at most ``MAX_LANGUAGES * N_BUCKETS`` numbers,
reach the driver. The log-probability matrix is broadcast, and each Arrow batch
of texts is scored with numpy.

Defined results: null texts and texts without any letter get ``und`` and score
0. With no labelled text at all every document gets ``und``. Other columns of
the input pass through untouched, whatever their names. An empty table gives no
rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.textbytes import column_bytes, document_chunks, release_memory
from homestat.session import table_path

N_BUCKETS = 1 << 15
#: Bounds the broadcast matrix: 256 languages take 32 MB.
MAX_LANGUAGES = 256
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages and, per hashed n-gram (row) and language (column), a log probability."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _ngram_buckets(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams of each order at each character, document offsets, and whether a document has letters.

    Texts are lower-cased and everything but letters becomes one blank sign.
    An n-gram that would start before its document reads blanks there.
    """
    pad = " " * (max(ORDERS) - 1)
    lowered = [pad + t.lower() for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in lowered])))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    has_letter = np.add.reduceat(letter, offsets[:-1], dtype=np.int64) > 0
    grams, value = [], codes * np.uint32(0x9E3779B1)
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            shifted = np.zeros_like(codes)
            shifted[order - 1:] = codes[: len(codes) - order + 1]
            value = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B) + shifted * np.uint32(0xC2B2AE35)
        if order in ORDERS:
            grams.append((value ^ (value >> np.uint32(13))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - 15))
    return grams, offsets, has_letter


def _chunks(texts: pa.Array):
    """Runs of whole texts of about a million bytes: the first's place, and the texts."""
    data, offsets = column_bytes(texts)
    for first, end, _, _ in document_chunks(data, offsets):
        yield first, [text or "" for text in texts.slice(first, end - first).to_pylist()]


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                own = batch.column(0).take(pa.array(np.flatnonzero(langs == lang)))
                documents[lang] = documents.get(lang, 0) + len(own)
                sums = totals.setdefault(lang, np.zeros(N_BUCKETS, np.int64))
                for _, part in _chunks(own):
                    for grams in _ngram_buckets(part)[0]:
                        sums += np.bincount(grams, minlength=N_BUCKETS)
        release_memory()
        for lang, sums in totals.items():
            seen = np.flatnonzero(sums)
            buckets = np.append(seen, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(buckets)), pa.array(buckets, pa.int32()), pa.array(np.append(sums[seen], documents[lang]))],
                ["lang", "bucket", "n"],
            )

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most this many rows come back: one for each language and bucket, one for its documents.
    table = counts.limit(MAX_LANGUAGES * (N_BUCKETS + 1) + 1).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    matrix = np.zeros((N_BUCKETS + 1, len(languages)))
    index = {lang: i for i, lang in enumerate(languages)}
    matrix[table["bucket"].to_numpy(), [index[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    grams, documents = matrix[:-1] + 0.5, matrix[-1]
    return LanguageModel(
        languages,
        np.log(documents / documents.sum()) if languages else np.zeros(0),
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of the likeliest language (``lang_pred``) and its posterior probability (``score``)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        m = shared.value
        best = np.full(len(texts), len(m.languages))
        score = np.zeros(len(texts))
        for first, part in _chunks(texts) if m.languages else ():
            grams, offsets, has_letter = _ngram_buckets(part)
            fit = m.log_prior + np.zeros((len(part), 1))
            for column in range(len(m.languages)):
                own = np.ascontiguousarray(m.log_likelihood[:, column])
                fit[:, column] += np.add.reduceat(sum(own[g] for g in grams), offsets[:-1], dtype=np.float64)
            top = fit.argmax(axis=1)
            posterior = 1 / np.exp(fit - fit.max(axis=1, keepdims=True)).sum(axis=1)
            best[first: first + len(part)] = np.where(has_letter, top, len(m.languages))
            score[first: first + len(part)] = np.where(has_letter, posterior, 0.0)
        release_memory()
        names = pa.array([*m.languages, UNDETERMINED])
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang_pred", "score"])

    return predict(text)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
