"""Toxicity scores from a sparse logistic regression trained online with FTRL-proximal.

Features are the words of a text, its pairs of neighbouring words and its pairs
with one word between (skip-grams), each present or not, hashed to ``2**20``
places. The learner keeps a learning rate for every coordinate, and its L1
penalty leaves few weights, which are broadcast for scoring.

It learns from at most ``MAX_TRAINING_ROWS`` labelled documents, the ones with
the smallest hashes, in one task that reads them as a stream, ``epochs`` times.
Every document is scored, over its whole text.

Defined results: null and empty texts get the score of a text without
features; with no labelled rows every score is 0.5. Repeated labels of a
document count once, toxic if any of them is; an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.textbytes import column_bytes, document_chunks, lower_ascii, mix64, release_memory, word_bounds, word_hashes
from homestat.session import table_path

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 20_000

#: Letters, digits and all bytes of non-ASCII characters.
_IS_TERM = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


@dataclass(frozen=True)
class FtrlSettings:
    """Learning rate (``alpha``, ``beta``), penalties, and how often a toxic text counts, as they are rare."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 20.0
    l2: float = 0.0
    toxic_weight: float = 5.0
    epochs: int = 3


def text_features(texts: pa.Array):
    """For runs of documents: first document, how many, and features as (document, place) pairs with repeats."""
    data, offsets = column_bytes(texts)
    for first, end, part, cuts in document_chunks(data, offsets):
        part = lower_ascii(part)
        starts, ends, firsts = word_bounds(part, cuts, _IS_TERM)
        words = word_hashes(part, starts, ends)
        owner = np.repeat(np.arange(end - first), np.diff(firsts))
        documents, hashes = [owner], [words]
        for apart, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
            together = owner[apart:] == owner[:-apart]
            documents.append(owner[apart:][together])
            hashes.append(mix64(words[:-apart] * np.uint64(factor) + words[apart:])[together])
        yield first, end - first, np.concatenate(documents), np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)


class FtrlLearner:
    """Logistic regression over binary features, updated one document at a time."""

    def __init__(self, settings: FtrlSettings):
        self.settings = settings
        size = (1 << FEATURE_BITS) + 1  # the last place is the constant term
        self.z = np.zeros(size)
        self.n = np.zeros(size)

    def weights(self, places) -> np.ndarray:
        s, z = self.settings, self.z[places]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1, 0)
        return -shrunk / ((s.beta + np.sqrt(self.n[places])) / s.alpha + s.l2)

    def learn(self, places: np.ndarray, label: int) -> None:
        """Update with a document's distinct features, the constant term among them."""
        weights = self.weights(places)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        gradient *= self.settings.toxic_weight if label else 1
        before = self.n[places]
        after = before + gradient * gradient
        self.z[places] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.settings.alpha * weights
        self.n[places] = after


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the non-zero weights, learned from ``text`` and the label ``toxic`` by ``doc_id``."""
    order = F.xxhash64(F.col("doc_id").cast("string"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Few enough to broadcast, so the texts that are not needed stay where they are.
    chosen = F.broadcast(known.orderBy(order, "doc_id").limit(MAX_TRAINING_ROWS))
    epochs = F.explode(F.sequence(F.lit(1), F.lit(settings.epochs)))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(epochs.alias("epoch"), order.alias("at"), "text", "toxic")

    def learn(batches):
        learner = FtrlLearner(settings)
        constant = np.array([1 << FEATURE_BITS])
        for batch in batches:
            truth = batch.column(3).to_numpy(zero_copy_only=False)
            for first, count, documents, places in text_features(batch.column(2)):
                features = np.unique(documents << FEATURE_BITS | places.astype(np.int64))
                bounds = np.searchsorted(features, np.arange(count + 1) << FEATURE_BITS)
                features &= (1 << FEATURE_BITS) - 1
                for i in range(count):
                    learner.learn(np.concatenate([features[bounds[i]: bounds[i + 1]], constant]), truth[first + i])
        weights = learner.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["place", "weight"])

    table = rows.repartition(1).sortWithinPartitions("epoch", "at", "text").mapInArrow(learn, "place long, weight double").toArrow()
    return table["place"].to_numpy(), table["weight"].to_numpy()


def toxicity_score(spark: SparkSession, weights: tuple[np.ndarray, np.ndarray], text: Column) -> Column:
    """Probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        places, values = shared.value
        table = np.zeros((1 << FEATURE_BITS) + 1)
        table[places] = values
        sums = np.full(len(texts), table[-1])
        for first, count, documents, found in text_features(texts):
            weighted = np.flatnonzero(table[found])
            features = np.unique(documents[weighted] << FEATURE_BITS | found[weighted].astype(np.int64))
            sums[first: first + count] += np.bincount(features >> FEATURE_BITS, table[features & ((1 << FEATURE_BITS) - 1)], count)
        release_memory()
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score(text)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, weights, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
