"""Language identification, toxicity and language-model scores."""

import collections
import math

import pytest
from cases import WORDS, documents, lower, odd_documents, prose, row
from pyspark.sql import functions as F

from homestat.llm import language_id, lm_scoring, toxicity


def test_languages_are_told_apart_and_odd_texts_are_defined(spark):
    rows = [row(1000 + i, prose(50 + i % 2, 80), lang=("en", "fr")[i % 2]) for i in range(40)]
    model = language_id.train_language_model(documents(spark, rows[:30] + [row(1, None), row(2, "text", lang=None)]))
    assert model.languages == ["en", "fr"]
    found = documents(spark, rows[30:] + odd_documents()).select("*", language_id.predict_language(spark, model, F.col("text")).alias("found")).collect()
    held_out = [r for r in found if r["doc_id"] >= 1000]
    assert all(r["found"]["lang_pred"] == r["lang"] and r["found"]["score"] > 0.9 for r in held_out)
    for r in found:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["found"]["lang_pred"] != "und") == letters and 0 <= r["found"]["score"] <= 1


def test_language_without_labelled_texts(spark):
    model = language_id.train_language_model(documents(spark, []))
    found = documents(spark, [row(1, "some words")]).select(language_id.predict_language(spark, model, F.col("text")).alias("x")).first()
    assert found["x"]["lang_pred"] == "und" and found["x"]["score"] == 0


def test_toxicity_on_held_out_texts(spark):
    # "grubble" and "snarf" stand for insults in these invented texts.
    def text(i):
        return prose(7000 + i, 60) + (" you Grubble, you snarf. " if i % 4 == 0 else " ") + prose(7001 + i, 30)

    docs = documents(spark, [row(i, text(i)) for i in range(800)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(5, None), (None, 1), (0, 0)], "doc_id long, toxic int")
    weights = toxicity.train_toxicity(docs, labels)
    assert len(weights[0]) < 5000
    scored = docs.where("doc_id >= 600").select("doc_id", toxicity.toxicity_score(spark, weights, F.col("text")).alias("score")).collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored)
    assert right >= 0.97 * len(scored)
    odd = documents(spark, odd_documents()).select(toxicity.toxicity_score(spark, weights, F.col("text")).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)


def test_toxicity_without_labels_is_undecided(spark):
    docs = documents(spark, [row(1, "words")])
    weights = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity_score(spark, weights, F.col("text"))).first()[0] == 0.5


def language_model_scores(spark, rows, learned, order=2):
    docs = documents(spark, rows).select("doc_id", "text", F.col("doc_id").isin([r[0] for r in learned]).alias("learned"))
    return lm_scoring.score_texts(docs, F.col("learned"), order=order).collect()


def test_language_model_counts_and_sums(spark):
    rows = odd_documents() + [row(200 + i, prose(9, 50 + i, vocabulary=12)) for i in range(30)]
    training = [r for r in rows if r[0] % 5]
    scored = language_model_scores(spark, rows, training)
    tokens = {r[0]: [*WORDS.findall(lower(r[1])), None] for r in rows}
    counts = collections.Counter(t for r in training for t in tokens[r[0]])
    total = sum(counts.values())
    assert len(scored) == len(rows)
    for r in scored:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r["base_score"] == pytest.approx(base)
        assert r["score"] <= 0
    model_text = [r for r in scored if r["doc_id"] >= 200]
    assert sum(r["score"] for r in model_text) > sum(r["base_score"] for r in model_text)


class BackoffByDefinition:
    """The probability of one token after the tokens before it, from counts in plain dictionaries."""

    def __init__(self, training, order):
        self.order, self.counts = order, collections.Counter()
        for r in training:
            own = self.tokens(r)
            self.counts.update(own[i - n + 1: i + 1] for i in range(1, len(own)) for n in range(1, order + 1) if n <= i + 1)
        words = [g for g in self.counts if len(g) == 1]
        self.total = sum(self.counts[g] for g in words) + 0.1 * (len(words) + 1)

    @staticmethod
    def tokens(r):
        return (None, *WORDS.findall(lower(r[1])), None)

    def probability(self, before, token):
        if not before:
            return (self.counts[token,] + 0.1) / self.total
        seen = self.counts[before]
        failure = 4 * max(seen, 1) ** 0.8
        return (self.counts[*before, token] + failure * self.probability(before[1:], token)) / (seen + failure)

    def score(self, r):
        own = self.tokens(r)
        return sum(math.log10(self.probability(own[max(0, i - self.order + 1): i], own[i])) for i in range(1, len(own)))


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 1 << 23), (2, 3000), (3, 20_000)])
def test_language_model_scores_follow_the_definition_in_blocks_of_any_size(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    rows = odd_documents() + [row(200 + i, prose(9, 50 + i, vocabulary=60)) for i in range(30)]
    training = [r for r in rows if r[0] % 5]
    model = BackoffByDefinition(training, order)
    scored = language_model_scores(spark, rows, training, order)
    assert {r["doc_id"]: r["score"] for r in scored} == pytest.approx({r[0]: model.score(r) for r in rows})


def test_a_pair_seen_twice_has_an_arc_in_a_large_corpus(spark):
    rows = [row(i, prose(i, 20_000)) for i in range(10)] + [row(20 + i, "quick zebra") for i in range(2)]
    model = BackoffByDefinition(rows, 2)
    assert {r["doc_id"]: r["score"] for r in language_model_scores(spark, rows, rows)} == pytest.approx({r[0]: model.score(r) for r in rows})


def test_the_words_after_any_state_share_all_probability():
    model = BackoffByDefinition([row(i, prose(3, 40, vocabulary=6)) for i in range(50)], 3)
    words = [g[0] for g in model.counts if len(g) == 1]
    for before in [(), *(g for g in model.counts if len(g) < 3 and (len(g) == 1 or g[-1] is not None))]:
        known = sum(model.probability(before, w) for w in words)
        assert known + model.probability(before, "never seen") == pytest.approx(1)


def test_language_model_without_training_texts_or_texts(spark):
    scored = language_model_scores(spark, [row(1, "a b"), row(1, "a b")], [])
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in scored] == [(3, 0, 0, 0)] * 2
    assert language_model_scores(spark, [], []) == []


def test_language_model_keeps_other_columns(spark):
    docs = documents(spark, odd_documents()).withColumns({"passed": F.array("source"), "block": F.lit(None), "learn": F.struct("lang"), "score": F.lit("old")})
    scored = lm_scoring.score_texts(docs, F.lit(True))
    kept = [c for c in docs.columns if c not in ("text", "score")]
    assert scored.columns == [*kept, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert sorted(map(repr, scored.select(kept).collect())) == sorted(map(repr, docs.select(kept).collect()))
