"""Repeated lines against a plain count. All texts are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from homestat.llm import line_dedup

BLANK = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def plain(rows):
    holders = defaultdict(list)
    for doc, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(doc)
    known = lambda ids: [i for i in ids if i is not None]
    found = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        gone = [len(k := key(line)) >= 20 and len(holders[k]) >= 3 and (doc is None or doc < max(known(holders[k]))) for line in lines]
        found.append((doc, len(lines), sum(gone), "\n".join(line for line, g in zip(lines, gone) if not g)))
    return sorted(found, key=repr)


def documents(seed=1, n=120):
    r = random.Random(seed)
    pool = [f"{'Ünusual' if i % 3 else 'plain'} line number {i:04d}" + "x" * (i % 5) for i in range(60)] + ["short", "", "  ", "exactly nineteen chr", "é" * 19, "é" * 20]
    dressed = lambda line: r.choice(["", " ", "\t", "\x0b"]) + (line.upper() if r.random() < 0.2 else line) + r.choice(["", "\r", "  "])
    rows = [(i, "\n".join(dressed(r.choice(pool)) for _ in range(r.randrange(0, 9)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "\n\n"), (3, rows[3][1]), (4, "another text\nof a known id"), (None, pool[0] + "\n" + pool[1]), (n + 3, "\n".join(pool * 200))]


def test_lines_equal_a_plain_count(spark):
    rows = documents()
    # Columns whose names the operator uses itself pass through.
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, lines string, top int").repartition(5)
    out = line_dedup.drop_repeated_lines(docs)
    assert {(r["lines"], r["top"]) for r in out.collect()} == {("x", 7)}
    assert sorted((tuple(r) for r in out.select("doc_id", "n_lines", "n_dropped", "text").collect()), key=repr) == plain(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_ledger_remembers_batches_and_merges_runs(spark, scratch):
    rows = [r for r in documents(2) if r[0] is not None]
    ledger = line_dedup.LineLedger(spark, scratch + "/ledger", fan_in=2)
    whole = line_dedup.line_keys(spark.createDataFrame(rows, "doc_id long, text string"))
    for i in range(4):
        ledger.add(whole.where(F.col("doc") % 4 == i))
        assert len(ledger.runs()) == (1, 1, 2, 1)[i]
    assert ledger.runs() == [(0, 3)]
    reopened = line_dedup.LineLedger(spark, scratch + "/ledger", fan_in=2)
    expected = whole.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc").alias("top")).where("documents >= 3")
    assert sorted(reopened.repeated().collect()) == sorted(expected.collect())


def test_the_registered_digest(spark, scratch):
    rows = [(i, "the same line in every text\nown line of text number %d" % i) for i in range(4)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.clean_document_lines(spark, scratch).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {i: (2, int(i < 3), digest(t if i == 3 else t.split("\n")[1])) for i, t in rows}
