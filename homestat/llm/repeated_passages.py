"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts are compared to a depth of ``length`` bytes, one
bucket at a time. A suffix's bucket is named by a short gram of its first
``length`` bytes, the one with the least hash, so equal strings always meet
and stand at the same distance from that gram.

1. Each text gives its grams, about one for every 170 bytes, each with a hash
   of the stretch around it.
2. Stretches that are equal all round are repeated as a whole. Counting them
   settles long copies without moving text.
3. Where a gram is repeated but its stretch is not, the repetition ends nearby.
   Only these stretches travel to their buckets, in which the strings at each
   distance from the gram are sorted.

Defined results: null and empty texts have no bytes; texts shorter than
``length`` stay whole; rows equal in id and text are one document; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.textbytes import column_bytes, document_chunks, mix64, running_sums, stretch_hashes
from homestat.session import materialize, table_path

LENGTH = 400
GRAM = 64
#: Stretches in a bucket, about, and the most of them that are sorted in one task; parts of larger buckets meet in pairs.
BUCKET_ROWS, PART_ROWS = 4_096, 16_384
_SORTED_ROWS = 4_096


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and the ``width - 1`` after it, for all full windows."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    to_end = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(table, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(to_end[:n], from_start[width - 1: width - 1 + n])


def chosen_grams(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place of every gram that names a bucket, its document, its hash, and the hash of the stretch around it."""
    starts = np.arange(max(len(data) - length + 1, 0))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[owner + 1]
    if not inside.any():
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    sums = running_sums(data)
    at = np.arange(len(data) - gram + 1)
    hashes = stretch_hashes(sums, at, at + gram)
    bits = np.uint64(len(data).bit_length())
    least = _least_ahead(hashes >> bits << bits | at.astype(np.uint64), length - gram + 1)
    places = np.unique(least[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.searchsorted(offsets, places, side="right") - 1
    low = np.maximum(places + gram - length, offsets[owner])
    high = np.minimum(places + length, offsets[owner + 1])
    shape = ((places - low) << 32 | high - places).astype(np.uint64)
    return places, owner, hashes[places], mix64(stretch_hashes(sums, low, high) + shape)


def _describe(batches, length: int, gram: int):
    """One row per text: size, digest, and its grams."""
    for batch in batches:
        data, offsets = column_bytes(batch.column(2))
        for first, end, part, cuts in document_chunks(data, offsets):
            places, owner, grams, stretches = chosen_grams(part, cuts, length, gram)
            raw = part.tobytes()
            digests = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            rows = pa.StructArray.from_arrays(
                [pa.array((places - cuts[owner]), pa.int32()), pa.array(grams.view(np.int64)), pa.array(stretches.view(np.int64))], ["at", "gram", "stretch"]
            )
            bounds = pa.array(np.searchsorted(owner, np.arange(end - first + 1)), pa.int32())
            ids = [batch.column(i).slice(first, end - first) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(np.diff(cuts)), pa.array(digests), pa.ListArray.from_arrays(bounds, rows)], ["doc_id", "key", "n_bytes", "sha256", "grams"])


def repeated_starts(stretches: np.ndarray, low: np.ndarray, high: np.ndarray, names: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that more than one row has in the same column.

    Rows are stretches of text with their gram in one column; text fills the
    columns from ``low`` to ``high``. Only rows with the same name are compared.
    """
    columns = np.arange(stretches.shape[1] - length + 1)
    inside = (columns >= low[:, None]) & (columns + length <= high[:, None])
    hashes = np.empty(inside.shape, dtype=np.uint64)
    for row in range(len(stretches)):
        sums = running_sums(stretches[row])
        hashes[row] = sums[length:] - sums[:-length]
    hashes = mix64(hashes + names[:, None])
    repeated = np.zeros(inside.shape, dtype=bool)
    for column in columns:
        rows = np.flatnonzero(inside[:, column])
        order = rows[np.argsort(hashes[rows, column])]
        same = hashes[order[1:], column] == hashes[order[:-1], column]
        repeated[order[1:][same], column] = True
        repeated[order[:-1][same], column] = True
    return repeated


def repeated_spans(docs: DataFrame, described: DataFrame, length: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """Spans (``key``, ``low``, ``high``) that are repeated, some of them overlapping; and the texts that have any."""
    before = length - gram
    grams = described.select("key", "n_bytes", F.inline("grams"))
    variants = materialize(grams.groupBy("gram", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one")), "stretches")
    shared = variants.groupBy("gram").agg(F.count("*").alias("variants"), F.min("n").alias("least")).where("variants > 1 or least > 1")
    shared = materialize(variants.join(shared, "gram"), "stretches")

    whole = grams.join(shared.where("n > 1").select("gram", "stretch"), ["gram", "stretch"])
    whole = whole.select("key", F.greatest(F.col("at") - before, F.lit(0)).alias("low"), F.least(F.col("at") + length, F.col("n_bytes")).cast("int").alias("high"))
    whole = materialize(whole, "spans")

    ends = shared.where("variants > 1 and least = 1").select("one.key", "one.at", "gram")
    ends = materialize(ends.groupBy("key").agg(F.collect_list(F.struct("at", "gram")).alias("ends")), "ends")
    touched = whole.select("key").union(ends.select("key")).distinct()
    texts = materialize(docs.join(touched, "key").select("key", "text").dropDuplicates(["key"]), "repeating-texts")

    bytes_of = F.encode("text", "utf-8")
    cut = texts.withColumn("bytes", bytes_of).join(ends, "key").select("key", "bytes", F.inline("ends"))
    first = F.greatest(F.col("at") - before, F.lit(0))
    cut = cut.select("key", "at", "gram", first.alias("low"), F.substring("bytes", first + 1, F.col("at") + length - first).alias("stretch"))
    n_buckets = ends.agg(F.coalesce(F.sum(F.size("ends")), F.lit(0))).first()[0] // BUCKET_ROWS + 1
    bucket = F.pmod(F.col("gram"), F.lit(n_buckets))
    parts = ends.select(F.inline("ends")).groupBy(bucket.alias("bucket")).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("key", "at"), F.col("parts")).cast("int")
    cut = cut.withColumn("bucket", bucket).join(parts, "bucket").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def sort_bucket(table):
        table = table.combine_chunks()
        grams = table["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams, kind="stable")
        found = []
        first = 0
        while first < len(order):  # whole grams, some thousand rows at a time
            last = min(first + _SORTED_ROWS, len(order))
            last = int(np.searchsorted(grams[order], grams[order[last - 1]], side="right"))
            rows = table.take(pa.array(order[first:last]))
            texts, at, low = rows["stretch"].to_pylist(), rows["at"].to_numpy(), rows["low"].to_numpy()
            shift = before - (at - low)
            lengths = np.array([len(t) for t in texts])
            matrix = np.zeros((len(texts), before + length), dtype=np.uint8)
            for i, t in enumerate(texts):
                matrix[i, shift[i]: shift[i] + len(t)] = np.frombuffer(t, dtype=np.uint8)
            starts = repeated_starts(matrix, shift, shift + lengths, grams[order[first:last]], length)
            edges = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, begin = np.nonzero(edges == 1)
            end = np.nonzero(edges == -1)[1]
            offset = at[row] - before
            found.append(pa.table({"key": rows["key"].combine_chunks().take(pa.array(row)), "low": pa.array(offset + begin, pa.int32()), "high": pa.array(offset + end - 1 + length, pa.int32())}))
            first = last
        return pa.concat_tables(found)

    grouped = cut.groupBy("bucket", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    return whole.union(grouped.applyInArrow(sort_bucket, "key long, low int, high int")), texts


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes, apart and in order), and ``kept_sha256`` of the other bytes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text"))
    described = docs.mapInArrow(
        lambda batches: _describe(batches, length, GRAM), "doc_id long, key long, n_bytes long, sha256 string, grams array<struct<at: int, gram: long, stretch: long>>"
    )
    described = materialize(described, "grams")
    once = described.dropDuplicates(["key"])
    spans, texts = repeated_spans(docs, once, length, GRAM)

    # Runs of overlapping spans become one.
    def step(merged, span):
        last = F.element_at(merged, -1)
        joined = F.struct(last["low"].alias("low"), F.greatest(last["high"], span["high"]).alias("high"))
        return F.when((F.size(merged) > 0) & (span["low"] <= F.get(merged, F.size(merged) - 1)["high"]), F.array_append(F.slice(merged, 1, F.size(merged) - 1), joined)).otherwise(F.array_append(merged, span))

    none = F.array().cast("array<struct<low: int, high: int>>")
    merged = spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("spans")).select("key", F.aggregate("spans", none, step).alias("removed"))
    parts = F.zip_with(
        F.concat(F.array(F.lit(0)), F.col("removed.high")), F.concat(F.col("removed.low"), F.array(F.octet_length("text"))),
        lambda a, b: F.substring(F.encode(F.col("text"), "utf-8"), a + 1, b - a),
    )
    digest = F.sha2(F.aggregate(parts, F.lit(b""), lambda joined, part: F.concat(joined, part)), 256)
    changed = merged.join(texts, "key").select("key", "removed", digest.alias("_sha256"))
    return described.select("doc_id", "key", "n_bytes", "sha256").join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", none).alias("removed"), F.coalesce("_sha256", "sha256").alias("kept_sha256")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document belong to strings of 400 bytes that occur elsewhere, and what is left."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["high"] - span["low"])
    return remove_repeats(docs).select("doc_id", "n_bytes", total.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
