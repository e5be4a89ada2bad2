"""Short codes for embeddings by product quantization in whole numbers.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry of that part's codebook. Equal parts are looked up once: the distinct parts
of a batch, in lexicographic order, are the leaves of a trie with one level for
each dimension. A depth-first walk carries the distances to all entries summed over the
dimensions so far, so parts with a common beginning share them. A leaf takes
the nearest entry and adds its part, times how often it occurs, to that entry's sum.

Codebooks are refined by rounds of assignment and averaging. Each task sends one
row for each entry to the shuffle, whatever its number of vectors. All arithmetic is exact.

Defined results: vectors that are null or empty, or hold components that are null,
not finite or beyond 65,536 in size, are left out, and so are those of another
length than the one with the smallest id; parts of a length that cannot be divided
are filled up with zeros; repeated rows are encoded each; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.session import materialize, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 65_536
#: Leaves below a node from which on its children are not walked one by one.
SMALL_SUBTREE = 64
#: Copies of a group's total that its rows are spread over.
SPREAD = 32


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest entry for each row of ``parts``, which are distinct and in order."""
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    depth_end = parts.shape[1]
    nodes = [(0, len(parts), 0, np.zeros(len(codebook), np.int64))]
    while nodes:
        first, end, depth, shared = nodes.pop()
        if depth < depth_end and end - first > SMALL_SUBTREE:
            values = parts[first:end, depth]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(values)) + 1, [len(values)]])
            steps = (values[cuts[:-1], None] - codebook[:, depth]) ** 2 + shared
            nodes += zip(first + cuts[:-1], first + cuts[1:], [depth + 1] * len(steps), steps, strict=True)
            continue
        distances = np.repeat(shared[None], end - first, axis=0)
        for d in range(depth, depth_end):
            distances += (parts[first:end, d, None] - codebook[:, d]) ** 2
        codes[first:end] = distances.argmin(axis=1)
        errors[first:end] = distances[np.arange(end - first), codes[first:end]]
    return codes, errors


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, the place of each given row among them, and how often each occurs."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors x parts x dimensions, as 64-bit numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), parts, -1)


def _part_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each part and entry, how many of a task's parts are nearest to it, and their sum."""
    sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _cut(batch.column(0), len(codebooks))
        for p, codebook in enumerate(codebooks):
            leaves, _, times = distinct_rows(vectors[:, p])
            codes, _ = nearest_entries(leaves, codebook)
            np.add.at(sums[p], codes, leaves * times[:, None])
            np.add.at(counts[p], codes, times)
    part, entry = np.nonzero(counts)
    dimensions = np.ascontiguousarray(sums[part, entry].T)
    yield pa.RecordBatch.from_arrays([*map(pa.array, (part, entry, counts[part, entry], *dimensions))],
                                     ["part", "entry", "times", *[f"d{i}" for i in range(len(dimensions))]])


def whole_number_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS) -> DataFrame:
    """The usable rows with the column ``_vector``: components times ``SCALE``, rounded down, in parts of equal length."""
    usable = (F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    rows = embeddings.where(usable)
    first = rows.where(F.col(id_col).isNotNull()).select(id_col, F.size(vector_col).alias("length")).orderBy(id_col, "length").first()
    length = first["length"] if first else 0
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    filled = F.concat(scaled, F.array_repeat(F.lit(0), -length % parts))
    return rows.where(F.size(vector_col) == length).withColumn("_vector", filled)


def train_codebooks(vectors: DataFrame, id_col: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, parts x entries x dimensions, that start from the vectors with the smallest ids.

    ``vectors`` is a written table from ``whole_number_vectors``. Each round
    brings one row for each entry to the driver.
    """
    start = vectors.where(F.col(id_col).isNotNull()).orderBy(id_col, "_vector").limit(entries).select("_vector").toArrow()["_vector"].combine_chunks()
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.ascontiguousarray(_cut(start, parts).transpose(1, 0, 2))
    dimensions = [f"d{i}" for i in range(codebooks.shape[2])]
    schema = ", ".join(f"{c} long" for c in ("part", "entry", "times", *dimensions))
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
        sums = vectors.select("_vector").mapInArrow(lambda batches, shared=shared: _part_sums(batches, shared.value), schema)
        totals = sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("times", *dimensions)]).toArrow()
        columns = [totals[c].to_numpy() for c in ("part", "entry", "times", *dimensions)]
        codebooks = codebooks.copy()
        codebooks[columns[0], columns[1]] = np.stack(columns[3:], axis=1) // columns[2][:, None]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (two hexadecimal digits for each part) and ``error``, the squared distance to what the code stands for."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    @F.arrow_udf("struct<code: string, error: bigint>")
    def look_up(column: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(column), len(codebooks)), np.uint8), np.zeros(len(column), np.int64)
        cut = _cut(column, len(codebooks)) if len(column) else None
        for p, codebook in enumerate(shared.value if len(column) else ()):
            leaves, place, _ = distinct_rows(cut[:, p])
            nearest, distance = nearest_entries(leaves, codebook)
            codes[:, p] = nearest[place]
            errors += distance[place]
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)], ["code", "error"])

    return vectors.withColumn("_found", look_up(F.col("_vector"))).withColumns({"code": F.col("_found.code"), "error": F.col("_found.error")}).drop("_found")


def with_group_error(encoded: DataFrame, group: str, name: str) -> DataFrame:
    """Add the sum of ``error`` over the rows with the same ``group``; nulls are one group.

    A group may hold much of the table, so its total is copied and its rows
    are spread over the copies.
    """
    totals = encoded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(name))
    copies = totals.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = encoded.withColumn("_copy", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int"))
    return rows.join(copies, (rows["_copy"] == copies["_copy"]) & rows[group].eqNullSafe(copies["_group"])).drop("_copy", "_group")


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors by vector and label."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding", "label")
    vectors = materialize(whole_number_vectors(embeddings).drop("embedding"), "whole-number-vectors")
    codebooks = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    encoded = with_group_error(materialize(encode(vectors, codebooks), "codes"), "label", "label_error")
    return encoded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
