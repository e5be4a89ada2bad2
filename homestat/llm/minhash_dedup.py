"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

1. Two permutations give every coordinate of a document's signature. Documents
   with equal shingle sets become one class, which its smallest id stands for.
2. Classes that agree on a band of coordinates meet in a bucket. There are as
   many bands as let all but one in 100,000 pairs at the least similarity meet.
3. A bucket is never expanded into all its pairs. Its members are compared
   with the member that meets most others, and links found so join them into
   components. Where members stay outside, all documents of the buckets around
   that component are compared in blocks, as matrices of their shingles.
4. Every link is confirmed on the full sets before it counts.

Defined results: null, empty and blank texts have no shingles and link with
nothing; a text shorter than a shingle is one shingle of all its words; rows
with the same id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.llm.shingles import HASH_BITS, circulant_signatures, shingle_sets
from homestat.llm.textbytes import column_bytes, document_chunks, mix64, release_memory, sum_by_document
from homestat.session import materialize, table_path

BAND_SIZE = 5
#: Greatest share of pairs at the least similarity that may have no band in common.
MISSED = 1e-5
#: Documents that are compared in one task; larger groups are split, and their parts compared in pairs.
PART_ROWS = 1_024
_BLOCK = 1_024


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words, and the least Jaccard similarity of a link, in percent."""

    words: int = 5
    percent: int = 80

    @property
    def bands(self) -> int:
        """The fewest bands that miss no more than the permitted share of pairs."""
        alike = (self.percent / 100) ** BAND_SIZE
        return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


def signature_table(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """For each ``doc_id`` and ``text``: ``n_shingles``, a 128-bit digest of the set, and the band keys."""
    words, n_bands = similarity.words, similarity.bands

    def sign(batches):
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for first, end, part, cuts in document_chunks(data, offsets):
                sets, bounds = shingle_sets(part, cuts, words)
                sizes = np.diff(bounds)
                digests = [sum_by_document(mix64(sets ^ np.uint64(seed)), bounds).view(np.int64) for seed in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179)]
                rows = np.ascontiguousarray(circulant_signatures(sets, bounds, n_bands * BAND_SIZE)).reshape(-1, n_bands, BAND_SIZE)
                keys = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), rows.shape[:2])
                for i in range(BAND_SIZE):
                    keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
                per_document = np.where(sizes > 0, n_bands, 0)
                bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_document)]), pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes), *map(pa.array, digests), bands],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
                )
        release_memory()

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


def confirm_links(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    words, percent = similarity.words, similarity.percent

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        both = pa.concat_arrays([pa.chunked_array([x.cast(pa.large_string())]).combine_chunks() for x in (left, right)])
        order = np.arange(2 * len(left)).reshape(2, -1).T.ravel()  # the texts of a pair side by side
        data, offsets = column_bytes(both.take(pa.array(order)))
        linked = np.zeros(len(left), dtype=bool)
        step = 2 * 256
        for first in range(0, 2 * len(left), step):
            cuts = offsets[first: first + step + 1]
            sets, bounds = shingle_sets(data[cuts[0]: cuts[-1]], cuts - cuts[0], words)
            sizes = np.diff(bounds)
            pair = np.repeat(np.arange(len(sizes)) // 2, sizes).astype(np.uint64)
            keys = np.sort(pair << np.uint64(HASH_BITS) | sets)
            common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(sizes) // 2)
            union = sizes[::2] + sizes[1::2] - common
            linked[first // 2: first // 2 + len(common)] = (union > 0) & (100 * common >= percent * union)
        release_memory()
        return pa.array(linked)

    left, right = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").where(similar(F.col("text_a"), F.col("text_b"))).select("a", "b")


def compare_group(ids: np.ndarray, components: np.ndarray, side: np.ndarray, texts: pa.Array, similarity: Similarity) -> np.ndarray:
    """For each document the smallest id that links between components lead to.

    ``side`` is 0 everywhere, or tells two parts apart of which only pairs across count.
    """
    data, offsets = column_bytes(texts)
    parts = [shingle_sets(part, cuts, similarity.words) for _, _, part, cuts in document_chunks(data, offsets)]
    sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
    shingles = np.unique(np.concatenate([sets for sets, _ in parts]), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(ids)), sizes)
    frequent = np.flatnonzero(np.bincount(shingles) > 1)
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    for first in range(0, len(frequent), _BLOCK):
        block = frequent[first: first + _BLOCK]
        low, high = np.searchsorted(shingles, [block[0], block[-1] + 1])
        column = np.searchsorted(block, shingles[low:high])
        inside = block[column] == shingles[low:high]
        has = np.zeros((len(ids), len(block)), dtype=np.float32)
        has[owner[low:high][inside], column[inside]] = 1
        common += has @ has.T
    linked = 100 * common.astype(np.float64) >= similarity.percent * (sizes[:, None] + sizes - common)
    linked &= components[:, None] != components
    if side.any() and not side.all():
        linked &= side[:, None] != side
    least = ids.copy()
    for _ in range(len(ids)):
        near = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (near == least).all():
            break
        least = near
    return least


def links_across(groups: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Links ``a``, ``b`` that join different components within the groups (``main``, ``id``, ``component``)."""
    parts = groups.groupBy("main").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    split = groups.join(parts, "main").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = split.select("main", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "id", "component")

    def compare(key, table):
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        side = (table["part"].to_numpy() != key[1].as_py()).astype(np.int8)
        least = compare_group(ids, table["component"].to_numpy(), side, table["text"].combine_chunks(), similarity)
        return pa.table({"a": ids[least != ids], "b": least[least != ids]})

    return split.join(texts, "id").groupBy("main", "first", "second").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for each row."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(signature_table(docs, similarity), "signatures")
    key = ["n_shingles", "digest_a", "digest_b"]
    classes = materialize(signed.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "classes")

    rows = classes.where("id is not null").select("id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(rows.join(shared, "bucket"), "buckets")
    met = members.groupBy("id").agg(F.sum("size").alias("met"))
    texts = docs.join(met.select(F.col("id").alias("doc_id")), "doc_id").groupBy(F.col("doc_id").alias("id")).agg(F.first("text").alias("text"))
    texts = materialize(texts, "candidates")
    centres = members.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("first"))
    members = materialize(members.join(centres, "bucket").select("bucket", "id", (-F.col("first.id")).alias("centre")), "buckets")
    pairs = members.where("id != centre").select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()
    links = materialize(confirm_links(pairs, texts, similarity), "links")
    found = connected_components(links)

    placed = members.join(found, "id", "left").select("bucket", "id", "centre", F.coalesce("component", "id").alias("component"))
    middle = found.select(F.col("id").alias("centre"), F.col("component").alias("main"))
    placed = materialize(placed.join(middle, "centre", "left").withColumn("main", F.coalesce("main", "centre")), "buckets")
    uneven = placed.where("component != main").select("bucket").distinct()
    groups = placed.join(uneven, "bucket").select("main", "id", "component").distinct()
    found = connected_components(links.union(links_across(groups, texts, similarity)))

    named = classes.join(found, "id", "left").select(*[F.col(c).alias(f"_{c}") for c in key], F.coalesce("component", "id").alias("component_id"))
    same = [F.col(c) == F.col(f"_{c}") for c in key]
    return signed.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles; one of each group is kept."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs, Similarity(words=3, percent=85)).withColumn("kept", F.col("doc_id") == F.col("component_id"))
