"""Repeated lines across documents, found through levelled sorted runs of line hashes.

A ledger holds, for every line seen so far, in how many documents it stands and
the greatest id among them. It consists of runs: tables sorted by the line's hash
and dealt to buckets by it. Each new batch of documents is merge-joined to the
runs, which tells its new lines from known ones, and adds a run of its own. As
soon as a level has enough runs, they are merged into one run of the next level,
so a batch never meets more than a few runs. Runs are read in place: only the
batch is shuffled.

A line's key is the line without outer white space and with A-Z lower-cased.
Short keys are left alone. A key that stands in enough documents loses all its
lines but those of the document with the greatest id.

Defined results: null and empty texts are one empty line; rows that repeat an id
count as documents of their own, and all rows with the greatest id keep the line; a row without an id
stands below all others; an empty table gives no rows. All other columns pass
through; columns named as those added are replaced.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.llm.textbytes import _IS_WORD, column_bytes, document_chunks, lower_ascii, running_sums, stretch_hashes
from homestat.session import materialize, subfolders, table_path, work_dir

LEAST_CODE_POINTS = 20
LEAST_DOCUMENTS = 3
#: Batches that a whole corpus is taken in.
BATCHES = 4
#: Least share of all lines of a key that is sent to every task: at most a hundred thousand keys.
COMMON_SHARE = 1e-5
KEY = ["high", "low"]


def _line_keys(batches):
    """Each document's distinct keys that are long enough, with the numbers of their lines; a key is a 128-bit hash."""
    for batch in batches:
        data, offsets = column_bytes(batch.column("text"))
        rows = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int32),) * 2]
        for first, end, part, cuts in document_chunks(data, offsets):
            part, count = lower_ascii(part), end - first
            breaks = np.flatnonzero(part == ord("\n"))
            starts, ends = np.sort(np.concatenate([cuts[:-1], breaks + 1])), np.sort(np.concatenate([breaks, cuts[1:]]))
            # An empty document's only line starts where the next document does; in order, starts and ends still match.
            owner = np.repeat(np.arange(count), np.diff(np.searchsorted(breaks, cuts)) + 1)
            number = np.arange(len(starts)) - np.searchsorted(owner, owner)
            inked = np.flatnonzero(_IS_WORD[part])
            a, b = np.searchsorted(inked, starts), np.searchsorted(inked, ends)
            some = np.flatnonzero(b > a)
            starts, ends = inked[a[some]], inked[b[some] - 1] + 1
            points = np.concatenate([[0], np.cumsum(part & 0xC0 != 0x80)])
            long = points[ends] - points[starts] >= LEAST_CODE_POINTS
            starts, ends, some = starts[long], ends[long], some[long]
            high, low = (stretch_hashes(running_sums(x), starts, ends).view(np.int64) if len(starts) else np.zeros(0, np.int64) for x in (part, 255 - part))
            owner, number = owner[some], number[some]
            order = np.lexsort((number, low, high, owner))
            owner, high, low, number = owner[order], high[order], low[order], number[order]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(high) != 0) | (np.diff(low) != 0)])) if len(order) else order
            rows.append((first + owner[new], high[new], low[new], np.diff(np.append(new, len(order))).astype(np.int32), number.astype(np.int32)))
        owner, high, low, sizes, numbers = map(np.concatenate, zip(*rows, strict=True))
        lines = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(numbers))
        ids = [batch.column(name).take(pa.array(owner)) for name in ("doc", "content")]
        yield pa.RecordBatch.from_arrays([*ids, pa.array(high), pa.array(low), lines], ["doc", "content", *KEY, "lines"])


def line_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and key: ``doc``, a hash of the whole text, the key, and the numbers of its lines."""
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("content"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc"], rows.schema["content"], *[T.StructField(c, T.LongType()) for c in KEY],
                           T.StructField("lines", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(_line_keys, schema)


@dataclass(frozen=True)
class LineLedger:
    """Runs of known lines in a folder on shared storage, which may outlive the session.

    A run's folder is named by the first and last batch in it. It counts once
    Spark's marker of a whole write is there, and then stands for all runs
    within its range; these stay until the ledger's owner removes them.
    """

    spark: SparkSession
    folder: str
    fan_in: int = 3

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of the runs that count, in order."""
        finished = sorted((tuple(map(int, n.split("-"))) for n in subfolders(self.spark, self.folder)), key=lambda r: (r[0], -r[1]))
        current: list[tuple[int, int]] = []
        for run in finished:
            if not current or run[0] > current[-1][1]:
                current.append(run)
        return current

    def _table(self, run: tuple[int, int]) -> tuple[str, str]:
        path = f"{self.folder}/{run[0]}-{run[1]}"
        return "line_run_" + hashlib.sha256(path.encode()).hexdigest()[:24], path

    def _write(self, run: tuple[int, int], rows: DataFrame) -> None:
        name, path = self._table(run)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.repartition(buckets, *KEY)
        dealt.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(name)

    def _read(self, run: tuple[int, int]) -> DataFrame:
        """A run with its buckets where this session wrote it, or else as plain files."""
        name, path = self._table(run)
        return self.spark.table(name) if self.spark.catalog.tableExists(name) else self.spark.read.parquet(path)

    def add(self, keys: DataFrame) -> None:
        """Add a batch of ``line_keys``; no document may be in two batches."""
        runs = self.runs()
        batch = keys.groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("doc").alias("top"))
        before, tops = [], [F.col("top")]
        for i, run in enumerate(runs):
            known = self._read(run).select(*KEY, F.col("documents").alias(f"documents_{i}"), F.col("top").alias(f"top_{i}"))
            batch = batch.join(known, KEY, "left")
            before.append(F.coalesce(f"documents_{i}", F.lit(0)))
            tops.append(F.col(f"top_{i}"))
        # The newest run that knows a line has the count of all batches up to then.
        seen = F.greatest(F.lit(0), F.lit(0), *before)
        number = runs[-1][1] + 1 if runs else 0
        self._write((number, number), batch.select(*KEY, (F.col("documents") + seen).alias("documents"), F.greatest(*tops, F.col("top")).alias("top")))
        self._compact()

    def _compact(self) -> None:
        """Merge the last runs of one level into a run of the next, as often as there are enough."""
        runs = self.runs()
        while len(last := runs[-self.fan_in:]) == self.fan_in and len({b - a for a, b in last}) == 1:
            merged = self._newest(last)
            self._write((last[0][0], last[-1][1]), merged)
            runs = self.runs()

    def _newest(self, runs: list[tuple[int, int]], least: int = 1) -> DataFrame:
        rows = reduce(DataFrame.unionByName, [self._read(run) for run in runs]).where(F.col("documents") >= least)
        return rows.groupBy(*KEY).agg(F.max("documents").alias("documents"), F.max("top").alias("top"))

    def repeated(self, least: int = LEAST_DOCUMENTS) -> DataFrame:
        """Keys that stand in at least ``least`` documents, in how many, and the greatest id."""
        return self._newest(self.runs(), least)


def _lines_to_drop(keys: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per document the numbers of its lines that go; ``keys`` and ``repeated`` are written tables.

    The few keys that make up much of all lines are sent to every task; each
    of the others has few rows, so none is hot in the join.
    """
    rows = keys.count()
    common = F.col("documents") >= COMMON_SHARE * rows
    frequent = F.broadcast(repeated.where(common).select(*KEY, F.col("top").alias("common_top")))
    met = keys.join(frequent, KEY, "left")
    other = repeated.where(~common).select(*KEY, "top")
    drops = [met.where("common_top IS NOT NULL").withColumnRenamed("common_top", "top"),
             met.where("common_top IS NULL").drop("common_top").join(other, KEY)]
    gone = drops[0].unionByName(drops[1], allowMissingColumns=True).where("doc IS NULL OR doc < top")
    return gone.groupBy("doc", "content").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


@F.arrow_udf(T.StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, gone in zip(texts, dropped, strict=True):
        gone = {*gone.as_py()} if gone.is_valid else ()
        kept.append("\n".join(line for i, line in enumerate(text.as_py().split("\n")) if i not in gone) if gone else None)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, ledger: LineLedger | None = None, batches: int = BATCHES,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without repeated lines, and ``n_lines`` (before) and ``n_dropped`` of each.

    With a ledger that already knows other documents, their lines count too.
    """
    spark = docs.sparkSession
    ledger = ledger or LineLedger(spark, work_dir(spark, "line-ledger"))
    keys = materialize(line_keys(docs, id_col, text_col).withColumn("batch", F.pmod(F.xxhash64("doc"), F.lit(batches))), "line-keys")
    for i in range(batches):
        ledger.add(keys.where(F.col("batch") == i))
    dropped = _lines_to_drop(keys.drop("batch"), materialize(ledger.repeated(), "repeated-lines"))

    # All columns travel as one, so their names cannot clash with those used here.
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text_col).alias("content"))
    same = rows["content"].eqNullSafe(dropped["content"]) & rows[f"row.{id_col}"].eqNullSafe(dropped["doc"])
    joined = rows.join(dropped, same, "left")
    # Only texts that lose lines go through Python.
    fewer = joined.withColumn("_kept", _without_lines(F.when(F.col("lines").isNotNull(), text), F.col("lines")))
    added = {
        text_col: F.coalesce("_kept", text),
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("lines"), F.lit(0)).cast("long"),
    }
    passed = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return fewer.select(*passed, *[value.alias(name) for name, value in added.items()])


def clean_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
