"""Packing documents into training sequences of a fixed length, by minimum bin slack.

Documents become token ids with an end mark. Only those longer than a sequence
are cut. How the pieces fit together depends on their lengths alone, so the
planner works on the count of each length: at most ``SEQUENCE_TOKENS`` numbers,
however large the corpus. It takes the longest piece left, finds by dynamic
programming over a bitset the combination of available lengths that fills the
sequence best, and uses that combination as often as the counts allow. Pieces
then look up their place by length and rank among the pieces of that length.

Defined results: null and empty texts are one end mark; repeated rows are
packed each for itself; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.llm.textbytes import column_bytes, document_chunks, release_memory
from homestat.llm.tokens import word_tokenizer
from homestat.session import materialize, table_path

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
#: Pieces are ranked in groups of about this many.
RANK_GROUP_ROWS = 50_000


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, text_col: str = "text") -> DataFrame:
    """One row per piece of a document: the other columns, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    passed = [c for c in docs.columns if c != text_col]

    def cut(batches):
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            data, offsets = column_bytes(batch.column(len(passed)))
            for first, end, part, cuts in document_chunks(data, offsets):
                ids, bounds = tokenizer.encode(part, cuts)
                owner, rows = [], []
                for i in range(end - first):
                    own = np.append(ids[bounds[i]: bounds[i + 1]], np.uint32(END_TOKEN)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), size)):
                        tokens = own[start: start + size]
                        owner.append(first + i)
                        rows.append((piece, start, len(tokens), tokens.tobytes()))
                others = batch.select(range(len(passed))).take(pa.array(owner))
                made = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([*others.columns, *made], [*passed, "piece", "start", "length", "ids"])
        release_memory()

    rows = docs.select(*passed, F.col(text_col).alias("_text"))
    made = T.StructType(rows.schema.fields[:-1]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return rows.mapInArrow(cut, made)


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equally used pieces, ordered by length and first rank within the length.

    A run puts ``each`` pieces of its length side by side into one sequence
    after another, from ``sequence`` on, at ``offset``.
    """

    length: np.ndarray
    first_rank: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def locate(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        keys = self.length.astype(np.int64) << 48 | self.first_rank
        run = np.searchsorted(keys, length.astype(np.int64) << 48 | rank, side="right") - 1
        turn, place = np.divmod(rank - self.first_rank[run], self.each[run])
        return self.sequence[run] + turn, self.offset[run] + place * length


def fullest_combination(counts: dict[int, int], lengths: list[int], room: int) -> list[tuple[int, int]]:
    """Lengths and how often each, whose sum comes closest to ``room`` from below.

    ``lengths`` are those with counts, longest first. Bit i of the set says
    that some combination of the lengths so far sums to i.
    """
    reachable, whole, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        if length > room:
            continue
        left, times = min(counts[length], room // length), 1
        while left:  # a group of 1, 2, 4, ... pieces at a time reaches every number of them
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= reachable << length * times & whole
            left -= times
            times *= 2
        if reachable >> room:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return sorted(used.items(), reverse=True)


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> PackingPlan:
    """Plan sequences for so many pieces of each length."""
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    lengths = sorted(left, reverse=True)
    runs, sequence = [], 0
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        used = dict(fullest_combination(left, lengths, size - longest))
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            runs.append((length, ranks[length], n, sequence, offset))
            ranks[length] += n * repeats
            left[length] -= n * repeats
            offset += length * n
        sequence += repeats
        lengths = [length for length in lengths if left[length]]
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return PackingPlan(*table.T.copy(), n_sequences=sequence)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces, whose ``length`` is at most ``size``.

    The pieces are read more than once, so they should be a written table.
    Ranks among equal lengths come from counts of small hashed groups, so a
    length that very many pieces share is ranked in many tasks.
    """
    spark = pieces.sparkSession
    passed = pieces.columns
    per_length = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = spark.sparkContext.broadcast(plan_packing(per_length, size))
    n_groups = sum(per_length.values()) // RANK_GROUP_ROWS + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*passed), F.lit(n_groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*[c for c in passed if c != "length"])
    ranked = grouped.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def locate(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = plan.value.locate(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    place = locate(F.col("length"), F.col("_rank") + F.col("_before"))
    return ranked.select(*passed, place.alias("_place")).select(*passed, "_place.sequence_id", "_place.offset")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    pieces = tokenize_pieces(docs, default_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(digests, "pieces"))
