"""Log-probabilities of texts under an n-gram model learned from the corpus, as a weighted backoff automaton.

The automaton has a state for every run of words that the training texts hold,
one word long or, for a higher order, longer. An arc leads from a state to each word seen after
it; a failure arc leads to the state without the first word, with a weight that
depends on how often the state was seen. At the root every word has its smoothed
share of all tokens. A text is read once from left to right, and the logarithms
of its arcs add up.

The automaton grows with the corpus, so no task holds it whole. Texts are dealt
into blocks of bounded size. Each block names its distinct n-grams once, these
names meet in buckets by their hash, and every block gets back the counts of its
own n-grams: the part of the automaton that its texts can reach. A frequent
n-gram is one entry a block, so no key is hot, and nothing is broadcast.

Defined results: null and empty texts are one token, the end; with no training
texts every token has the same probability; repeated rows are scored each; an
empty table gives no rows; a column named like a result gives way to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homestat.llm.textbytes import column_bytes, document_chunks, lower_ascii, mix64, release_memory, word_bounds, word_hashes
from homestat.session import table_path

#: Added to every count at the root.
SMOOTHING = 0.1
#: A state seen n times gives its failure arc the weight of FAILURE * n ** FAILURE_POWER further tokens.
FAILURE, FAILURE_POWER = 4.0, 0.8
#: Bytes of text in a block. There are about as many buckets as blocks.
BLOCK_BYTES = 8 << 20

END = np.uint64(0x9B1F3C5D7E2A4861)

RESULTS = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, with an end after each, and n + 1 offsets into them."""
    data, offsets = column_bytes(texts)
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, end, part, cuts in document_chunks(data, offsets):
        part = lower_ascii(part)
        starts, ends, firsts = word_bounds(part, cuts)
        found = np.full(len(starts) + end - first, END)
        found[np.arange(len(starts)) + np.repeat(np.arange(end - first), np.diff(firsts))] = word_hashes(part, starts, ends)
        tokens.append(found)
        sizes.append(np.diff(firsts) + 1)
    return np.concatenate(tokens), np.cumsum(np.concatenate(sizes))


def _ngrams(tokens: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length up to ``order`` and each token, the n-gram that ends there, and whether the text has one.

    A text starts in the state after an end. The end of the text before it, or
    of the last one for the first, stands there.
    """
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    names, there = [tokens], [np.ones(len(tokens), bool)]
    for length in range(2, order + 1):
        there.append(place >= length - 2)
        names.append(np.where(there[-1], mix64(mix64(np.roll(names[-1], 1)) + tokens), tokens))
    return np.stack(names), np.stack(there)


def _planes(numbers: np.ndarray) -> bytes:
    """The bytes of 64-bit numbers, all lowest ones first, so that the zeros of small numbers lie together and compress."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: pa.Scalar, dtype: type) -> np.ndarray:
    raw = np.frombuffer(planes.as_buffer(), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(dtype).ravel()


def _by_bucket(names: np.ndarray, times: np.ndarray, bits: int) -> dict[str, list]:
    """Ascending names as steps from one to the next, and their counts, cut where the first ``bits`` bits change."""
    buckets = (names >> np.uint64(64 - bits)).astype(np.int64)
    cuts = [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(names)]
    found = {"bucket": [], "names": [], "times": []}
    for start, end in zip(cuts, cuts[1:]):
        found["bucket"].append(int(buckets[start]))
        found["names"].append(_planes(np.diff(names[start:end], prepend=np.uint64(0))))
        found["times"].append(_planes(times[start:end]))
    return found


def _met(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """All names of a bucket's rows, their counts, and where each row's names end."""
    names = [np.cumsum(_numbers(x, np.uint64), dtype=np.uint64) for x in table["names"]]
    return np.concatenate(names), np.concatenate([_numbers(x, np.int64) for x in table["times"]]), np.cumsum([len(x) for x in names])


def _count_words(training: DataFrame, bits: int) -> tuple[int, int]:
    """How many tokens the texts have, and how many distinct ones."""

    def summed(batches):
        for batch in batches:
            names, times = np.unique(_tokens(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict(_by_bucket(names, times.astype(np.int64), bits))

    def counted(table: pa.Table) -> pa.Table:
        names, times, _ = _met(table)
        return pa.table({"tokens": [int(times.sum())], "words": [len(np.unique(names))]})

    parts = training.mapInArrow(summed, "bucket long, names binary, times binary")
    parts = parts.groupBy("bucket").applyInArrow(counted, "tokens long, words long")
    return tuple(parts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words")]).first())


def log_probabilities(counts: np.ndarray, there: np.ndarray, total: float) -> tuple[np.ndarray, np.ndarray]:
    """Each token's log-probability at the root and in its state, from the counts of the n-grams that end there."""
    root = (counts[0] + SMOOTHING) / total
    found = root
    for below, times, exists in zip(counts, counts[1:], there[1:]):
        seen = np.roll(below, 1).astype(np.float64)
        failure = FAILURE * np.maximum(seen, 1) ** FAILURE_POWER
        found = np.where(exists, (times + failure * found) / (seen + failure), found)
    return np.log10(root), np.log10(found)


def score_texts(docs: DataFrame, learn: Column, text_col: str = "text", order: int = 2) -> DataFrame:
    """The other columns of ``docs``, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows for which ``learn`` is true. Both scores are
    base-10 logarithms; the base score takes every token at the root. An arc
    covers at most ``order`` words; each more costs about as much again.
    """
    results = StructType.fromDDL(RESULTS)
    passed = [c for c in docs.columns if c != text_col and c not in results.names]
    n_bytes = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = max(1, int(n_bytes // BLOCK_BYTES).bit_length())
    n_tokens, n_words = _count_words(docs.where(learn).select(text_col), bits)
    total = n_tokens + SMOOTHING * (n_words + 1)

    def distinct(texts: pa.Table):
        tokens, offsets = _tokens(texts["text"].combine_chunks())
        names, there = _ngrams(tokens, offsets, order)
        names, place = np.unique(names, return_inverse=True)
        return names, place.reshape(there.shape), there, offsets

    def asked(texts: pa.Table) -> pa.Table:
        names, place, there, offsets = distinct(texts)
        learned = np.repeat(texts["learn"].to_numpy(), np.diff(offsets)) & there
        found = _by_bucket(names, np.bincount(place[learned], minlength=len(names)), bits)
        release_memory()
        return pa.table({"block": pa.repeat(texts["block"][0], len(found["bucket"])), **found})

    def answered(bucket: pa.Table) -> pa.Table:
        names, times, ends = _met(bucket)
        names, place = np.unique(names, return_inverse=True)
        counts = np.bincount(place, times, len(names)).astype(np.int64)[place]
        release_memory()
        return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "times": [_planes(x) for x in np.split(counts, ends[:-1])]})

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, place, there, offsets = distinct(texts)
        counts = np.concatenate([_numbers(x, np.int64) for x in answers.sort_by("bucket")["times"]])[place] * there
        sums = [np.add.reduceat(x, offsets[:-1]) for x in ((counts[0] > 0).astype(np.int64), *log_probabilities(counts, there, total))]
        release_memory()
        values = [np.diff(offsets), sums[0], np.full(len(texts), n_tokens), *sums[1:]]
        return pa.table([texts["passed"], *map(pa.array, values)], ["passed", *results.names])

    row = F.monotonically_increasing_id()
    blocks = docs.select(
        F.pmod(F.xxhash64(row), F.lit(1 << bits)).alias("block"), F.coalesce(learn, F.lit(False)).alias("learn"),
        F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *passed).alias("passed"),
    )
    questions = blocks.groupBy("block").applyInArrow(asked, "block long, bucket long, names binary, times binary")
    answers = questions.groupBy("bucket").applyInArrow(answered, "block long, bucket long, times binary")
    schema = StructType([blocks.schema["passed"], *results])
    found = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)
    return found.select(*[F.col("passed")[c].alias(c) for c in passed], *results.names)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"))
