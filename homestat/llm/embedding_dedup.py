"""Near-duplicate embeddings found through spherical-cap filters.

A filter is a direction in space, and a vector belongs to it if it lies in the
cap around that direction. Directions are random product codes: each of several
rotations cuts the dimensions into two halves with a small codebook each, and
every pair of codewords is a direction. Sorting the scores of the halves lists
all directions above the threshold without trying every pair. Vectors that
share a filter are compared by their cosine.

Scores are sums of whole numbers, so every task finds the same filters for a
vector. A pair counts in the first filter that both share, and so only once,
without a list of pairs. Equal vectors are compared as one, with a weight.

Measured on random pairs at a cosine of exactly 0.9, all of 1500 shared a
filter.

Vectors of different lengths do not link; each length has filters of its own.

Defined results: vectors that are null or zero, or that hold null or non-finite
components link with nothing and keep their row; repeated rows link with each
other; an empty table gives no rows. Only the id and the vector are read, so other
columns may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.components import connected_components
from homestat.session import materialize, table_path

ROTATIONS = 12
#: Filters of a rotation that a random vector belongs to, on average.
FILTERS_EACH = 6
LEAST_CODES = 128
#: Vectors in a filter, on average, from which on the codebooks grow.
BUCKET_ROWS = 5_000
#: Vectors that are compared in one task; larger buckets are split, and their parts compared in pairs.
PART_ROWS = 16_384
_BLOCK = 2_048
_SCALE = 1 << 12


@dataclass(frozen=True)
class CapFilters:
    """Directions of the codewords, in whole numbers, one column each, and the threshold of each rotation."""

    directions: np.ndarray  # dimensions x (rotation, half, code)
    thresholds: np.ndarray
    codes: int

    @classmethod
    def build(cls, dimensions: int, codes: int = LEAST_CODES, seed: int = 7) -> CapFilters:
        random = np.random.default_rng(seed)
        half = dimensions // 2
        columns = []
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
            for part in (rotation[:, :half], rotation[:, half:]):
                words = random.normal(size=(part.shape[1], codes))
                columns.append(part @ (words / np.maximum(np.linalg.norm(words, axis=0), 1e-12)))
        filters = cls(np.rint(np.concatenate(columns, axis=1) * _SCALE), np.zeros(ROTATIONS), codes)
        scores = filters._scores(random.normal(size=(256, dimensions)))
        # The limit lies just above this many scores; the others are not kept.
        above = FILTERS_EACH * len(scores)
        limits = []
        for r in range(ROTATIONS):
            highest = np.zeros(0)
            for left, right in scores[:, r]:
                highest = np.concatenate([highest, (left[:, None] + right).ravel()])
                highest = np.partition(highest, -above - 1)[-above - 1:]
            last, next_higher = np.partition(highest, 1)[:2]
            limits.append(last + np.ceil((next_higher - last) * FILTERS_EACH / codes**2))
        return cls(filters.directions, np.array(limits), codes)

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (np.rint(units * _SCALE) @ self.directions).reshape(len(vectors), ROTATIONS, 2, self.codes)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (vector, filter) pairs above the thresholds, ordered by vector and filter."""
        owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first in range(0, len(vectors), _BLOCK):
            scores = self._scores(vectors[first: first + _BLOCK])
            for r in range(ROTATIONS):
                left, right = scores[:, r, 0], scores[:, r, 1]
                row, code = np.nonzero(left >= self.thresholds[r] - right.max(axis=1, keepdims=True))
                which, other = np.nonzero(left[row, code][:, None] + right[row] >= self.thresholds[r])
                owners.append(first + row[which])
                found.append((r * self.codes + code[which]) * self.codes + other)
        owner, found = np.concatenate(owners), np.concatenate(found)
        order = np.lexsort((found, owner))
        return owner[order], found[order]


def _linked(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    return left @ right.T >= cosine


def compare_bucket(ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, side: np.ndarray, code: int, codes: int, owner: np.ndarray, found: np.ndarray, cosine: float):
    """Links between the vectors that share a filter whose first half is ``code``.

    ``owner`` and ``found`` are all (vector, filter) pairs of these vectors.
    ``side`` is 0 everywhere, or tells two parts apart of which only pairs
    across count. Returns for each vector the weight of the partners that no
    earlier filter has seen, and the smallest id linked to it here.
    """
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = np.zeros(len(ids), np.int64)
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    labels = rank.copy()
    here = found // codes == code
    members = owner[here][np.argsort(found[here], kind="stable")]
    names, starts = np.unique(np.sort(found[here]), return_index=True)
    crossing = side.any() and not side.all()
    for name, group in zip(names, np.split(members, starts[1:]), strict=True):
        if len(group) < 2:
            continue
        for a in range(0, len(group), _BLOCK):
            for b in range(a, len(group), _BLOCK):
                rows, columns = group[a: a + _BLOCK], group[b: b + _BLOCK]
                linked = _linked(units[rows], units[columns], cosine)
                if a == b:
                    np.fill_diagonal(linked, False)
                if crossing:
                    linked &= side[rows][:, None] != side[columns]
                if not linked.any():
                    continue
                rows_in, columns_in = linked.any(axis=1), linked.any(axis=0)
                rows, columns, linked = rows[rows_in], columns[columns_in], linked[np.ix_(rows_in, columns_in)]
                new = linked & ~_share_earlier(rows, columns, owner, found, name)
                counts[rows] += new @ weights[columns]
                if a != b:
                    counts[columns] += new.T @ weights[rows]
                while True:
                    least = np.minimum(labels[rows], np.where(linked, labels[columns], len(ids)).min(axis=1))
                    back = np.minimum(labels[columns], np.where(linked, least[:, None], len(ids)).min(axis=0))
                    if (least == labels[rows]).all() and (back == labels[columns]).all():
                        break
                    np.minimum.at(labels, rows, least)
                    np.minimum.at(labels, columns, back)
    return counts, ids[order][labels]


def _share_earlier(rows: np.ndarray, columns: np.ndarray, owner: np.ndarray, found: np.ndarray, name: int) -> np.ndarray:
    """Whether each row and column belong together to a filter before ``name``."""
    early = found < name
    owner, found = owner[early], found[early]

    def table(members: np.ndarray, names: np.ndarray) -> np.ndarray:
        place = np.full(max(owner.max(initial=0), members.max()) + 1, -1)
        place[members] = np.arange(len(members))
        inside = place[owner] >= 0
        column = np.searchsorted(names, found[inside])
        known = (column < len(names)) & (names[np.minimum(column, len(names) - 1)] == found[inside]) if len(names) else np.zeros(len(column), bool)
        belongs = np.zeros((len(members), len(names)), dtype=np.float32)
        belongs[place[owner[inside]][known], column[known]] = 1
        return belongs

    names = np.unique(found[np.isin(owner, rows)])
    return table(rows, names) @ table(columns, names).T > 0


def _links_of_length(classes: DataFrame, dimensions: int, count: int, cosine: float) -> DataFrame:
    """For vectors of one length that link within a bucket: ``n``, the weight of new partners, and ``least``, the smallest id reached there."""
    codes = max(LEAST_CODES, int(np.ceil(np.sqrt(count * FILTERS_EACH / BUCKET_ROWS))))
    filters = classes.sparkSession.sparkContext.broadcast(CapFilters.build(dimensions, codes))

    def vectors_of(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)

    @F.arrow_udf("array<int>")
    def filters_of(vectors: pa.Array) -> pa.Array:
        owner, found = filters.value.decode(vectors_of(vectors))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(vectors) + 1)), pa.int32()), pa.array(found, pa.int32()))

    placed = materialize(classes.withColumn("filters", filters_of(F.col("vector"))), "filters")
    bucket = F.explode(F.array_distinct(F.transform("filters", lambda f: F.floor(f / codes).cast("int"))))
    spread = placed.select("id", "weight", "vector", "filters", bucket.alias("bucket"))
    parts = spread.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    split = spread.join(parts, "bucket").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    split = split.withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))

    def compare(key, table):
        table = table.combine_chunks()
        ids, weights = table["id"].to_numpy(), table["weight"].to_numpy()
        side = (table["part"].to_numpy() != key[1].as_py()).astype(np.int8)
        lists = table["filters"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        found = lists.flatten().to_numpy().astype(np.int64)
        counts, least = compare_bucket(ids, weights, vectors_of(table["vector"].combine_chunks()), side, key[0].as_py(), codes, owner, found, cosine)
        seen = (counts > 0) | (least != ids)
        return pa.table({"id": ids[seen], "n": counts[seen], "least": least[seen]})

    columns = ("bucket", "first", "second", "part", "id", "weight", "vector", "filters")
    return split.select(*columns).groupBy("bucket", "first", "second").applyInArrow(compare, "id long, n long, least long")


def linked_embeddings(embeddings: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at the cosine or above) and ``component_id``, for each row."""
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    good = rows.where(usable & F.col("vec_id").isNotNull())
    classes = materialize(good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "vectors")
    lengths = classes.groupBy(F.size("vector").alias("length")).count().orderBy("length").collect()  # one row for each length
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = [_links_of_length(classes.where(F.size("vector") == r["length"]), r["length"], r["count"], cosine) for r in lengths]
    found = materialize(reduce(DataFrame.unionByName, links), "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    totals = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = classes.join(totals, "id", "left").join(components, "id", "left").select(
        F.col("vector").alias("_vector"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = rows.join(named, F.when(usable & F.col("vec_id").isNotNull(), F.col("vector")) == F.col("_vector"), "left")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def find_linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.9 or more; one of each group is kept."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return linked_embeddings(embeddings).withColumn("kept", F.col("vec_id") == F.col("component_id"))
