"""Packing, mixing, and the whole pipeline."""

import collections
import math

import corpus_pipeline
import numpy as np
import pytest
from cases import documents, odd_documents, prose, row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homestat.llm import sequence_packing, source_mixing
from homestat.session import materialize


def check_layout(rows, size):
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_documents_come_back_from_their_sequences(spark):
    path = sequence_packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = odd_documents() + [row(200, "a <|endoftext|> b<|endoftext|>"), row(201, "a\x1cb \x85c\xa0d é ΑΣ ≠")]
    pieces = materialize(sequence_packing.tokenize_pieces(documents(spark, rows), path), "pieces")
    packed = sequence_packing.pack_pieces(pieces).collect()
    check_layout(packed, 4096)
    assert {r["name"] for r in packed} == {"clash"}
    for doc_id, text, *_ in rows:
        own = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["length"] == 4096 for r in own[:-1]) and [r["start"] for r in own] == [4096 * i for i in range(len(own))]


def test_packing_fills_sequences(spark):
    random = np.random.default_rng(1)
    lengths = [int(x) for x in np.concatenate([random.integers(1, 4097, 3000), np.full(2000, 1365), [4096] * 5])]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = sequence_packing.pack_pieces(materialize(pieces, "pieces")).collect()
    assert len(packed) == len(lengths)
    assert check_layout(packed, 4096) <= 1.005 * math.ceil(sum(lengths) / 4096) + 1


def test_fullest_combination_against_all_subsets():
    counts = {9: 1, 7: 2, 5: 1, 4: 3}
    for room in range(40):
        best = max(s for a in range(2) for b in range(3) for c in range(2) for d in range(4) if (s := 9 * a + 7 * b + 5 * c + 4 * d) <= room)
        found = sequence_packing.fullest_combination(counts, sorted(counts, reverse=True), room)
        assert sum(length * n for length, n in found) == best and all(n <= counts[length] for length, n in found)


def test_packing_an_empty_table(spark):
    pieces = sequence_packing.tokenize_pieces(documents(spark, []), sequence_packing.default_tokenizer())
    assert sequence_packing.pack_pieces(materialize(pieces, "pieces")).count() == 0


def mixture_rows():
    return [row(i, prose(i, 30), source=("big", "big", "big", "big", "small", None)[i % 6]) for i in range(1200)]


def test_mixing_keeps_all_and_meets_the_repetition_limit(spark):
    docs = documents(spark, mixture_rows())
    mixed = source_mixing.mix_sources(docs, max_repeats=1.5, block_tokens=2000)
    per_source = {r["source"]: r for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()}
    assert {s: r["ids"] for s, r in per_source.items()} == {"big": 800, "small": 200, None: 200}
    assert per_source["big"]["n"] == 800
    assert all(per_source[s]["n"] == pytest.approx(300, abs=3) for s in ("small", None))
    # Every block holds the sources at about their weights.
    blocks = mixed.groupBy("block").agg(F.avg((F.col("source") == "big").cast("int")), F.count("*")).collect()
    assert len(blocks) > 10 and all(0.3 < r[1] <= 1 for r in blocks)


def test_exponent_for_an_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "name string, all_tokens long")
    exponent = source_mixing.find_exponent(sources, min_entropy=1.0)
    weights = np.array([900, 90, 10.0]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-4)
    assert source_mixing.find_exponent(sources, min_entropy=5.0) == 0


def test_mixing_with_columns_of_its_own_names(spark):
    docs = documents(spark, mixture_rows()[:60])
    plain = source_mixing.mix_sources(docs).select("doc_id", "epoch", "block")
    clashing = docs.withColumns({c: F.concat(F.lit("x"), "doc_id") for c in source_mixing.OWN_COLUMNS})
    mixed = source_mixing.mix_sources(clashing)
    assert sorted(mixed.select("doc_id", "epoch", "block").collect()) == sorted(plain.collect())
    assert all(r["_whole"] == r["_name"] == f"x{r['doc_id']}" for r in mixed.collect())


def test_mixing_odd_and_empty_tables(spark):
    rows = odd_documents()
    mixed = source_mixing.mix_sources(documents(spark, rows))
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} == {r[0] for r in rows}
    assert source_mixing.mix_sources(documents(spark, [])).count() == 0


def test_pipeline_stages_on_odd_documents(spark):
    rows = odd_documents()
    # A made-up password.
    rows += [row(500, prose(31, 60) + " password=abcdefgh1234 " + prose(32, 60)), rows[6]]
    docs, sizes = documents(spark, rows).drop("name", "_row"), []
    for name, stage in corpus_pipeline.STAGES:
        out = materialize(stage(spark, docs, ""), "stage")
        if stage is not corpus_pipeline.pack_sequences:
            assert out.columns == docs.columns
        docs = out
        sizes.append(out.count())
        if stage is corpus_pipeline.redact_secrets:
            texts = {r["doc_id"]: r["text"] for r in out.collect()}
            assert "[SECRET]" in texts[500] and "abcdefgh1234" not in texts[500]
    kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert not kept & {0, 1, 2, 7, 8, 9, 100} and {3, 4, 5, 6, 10, 500} <= kept


def test_stages_return_columns_of_any_name_unchanged(spark):
    names = ["epoch", "findings", "blob_id", "_whole", "_row", "piece", "other_columns", "block", "a.b"]
    # A made-up password.
    rows = [row(i, prose(i, 80) + " password=abcdefgh1234") for i in range(6)]
    docs = documents(spark, rows).drop("name", "_row")
    docs = docs.select("*", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = materialize(stage(spark, docs, ""), "stage")
        assert out.columns == docs.columns
        found = out.collect()
        assert {r["doc_id"] for r in found} == set(range(6)) and all(r[n] == f"{n}{r['doc_id']}" for r in found for n in names)
        docs = out
    assert not docs.where(F.col("text").contains("abcdefgh1234")).count()


def test_documents_without_language_labels_are_kept(spark):
    rows = [(*r[:2], None, *r[3:]) for r in odd_documents()]
    docs = documents(spark, rows).drop("name", "_row")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    expected = {r[0] for r in rows if any(c.isalpha() for c in r[1] or "")}
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(i, None) for i in expected} != set()


def test_pipeline_on_an_empty_table(spark):
    docs = documents(spark, []).drop("name", "_row")
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), "stage")
    assert docs.count() == 0
