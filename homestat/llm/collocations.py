"""Phrases whose words stand together more often than chance, per language.

Every word leads a window of itself and the words after it in its piece of text,
filled up where the piece ends. Only these longest windows are counted. ROLLUP
over their columns then sums the counts of successively shorter beginnings, which
gives the frequency of every shorter phrase as well, since each phrase begins some
window. Single words have been counted before, so windows without a second word
are not needed.

A phrase is at most as frequent as any pair of words in it, so windows end
before the first pair that is too rare. Which words and pairs are frequent is kept in a
filter of fixed size: where it is full, windows are longer than they need
be, but no phrase is lost and no count changes.

Words are named by 64-bit hashes of language and word until the end, when the few
frequent phrases get their text.

Defined results: null texts are empty; a null language is ``und``; repeated rows
count each; empty tables and languages without frequent phrases give no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.llm.textbytes import column_bytes, document_chunks, lower_ascii, mix64, word_bounds, word_hashes
from homestat.session import materialize, table_path

LONGEST = 5
LEAST_COUNT = 100
TOP = 2_000
#: A phrase is left out if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 100
UNDETERMINED = "und"

_SEPARATES = np.zeros(256, dtype=bool)
_SEPARATES[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_SEPARATES
_IN_WORD[list(b" \t")] = False

#: Places of the filter of frequent words and pairs: 16 MB for each, however many there are.
FILTER_PLACES = 1 << 24
#: Bits of a pair's name that are counted. Pairs that share them only fill the filter.
PAIR_BITS = 40
WORDS = [f"w{i + 1}" for i in range(LONGEST)]


def _tokens(batch: pa.RecordBatch):
    """Runs of texts: languages, the run's bytes, word bounds, word names, each word's language, and which words are followed within their piece."""
    languages = batch.column(0).dictionary_encode()
    names = languages.dictionary.to_pylist()
    codes = np.array([int.from_bytes(hashlib.sha256(n.encode()).digest()[:8], "little") for n in names], dtype=np.uint64)
    spoken = languages.indices.to_numpy()
    data, offsets = column_bytes(batch.column(1))
    for first, end, part, cuts in document_chunks(data, offsets):
        part = lower_ascii(part)
        starts, ends, firsts = word_bounds(part, cuts, _IN_WORD)
        if not len(starts):
            continue
        owner = np.repeat(np.arange(first, end), np.diff(firsts))
        words = np.maximum(mix64(word_hashes(part, starts, ends) ^ codes[spoken[owner]]), np.uint64(1))
        breaks = np.concatenate([[0], np.cumsum(_SEPARATES[part])])
        followed = np.append((owner[1:] == owner[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]]), False)
        yield languages.dictionary, part, starts, ends, words, spoken[owner], followed


def _pair_names(words: np.ndarray) -> np.ndarray:
    """A name for each word and the next one; the last has none and gets 0."""
    return np.append(mix64(mix64(words[:-1]) + words[1:]) >> np.uint64(64 - PAIR_BITS), np.uint64(0))


def _places(names: np.ndarray) -> np.ndarray:
    return (names % np.uint64(FILTER_PLACES)).astype(np.int64)


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of bytes as a text column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)]).cast(pa.string())


def _word_counts(batches):
    """Sums of equal words in each run of texts; the word 0 has the sum of all words of a language."""
    for batch in batches:
        for languages, part, starts, ends, words, spoken, _ in _tokens(batch):
            unique, place, times = np.unique(words, return_index=True, return_counts=True)
            totals = np.bincount(spoken, minlength=len(languages))
            texts = pa.concat_arrays([_slices(part, starts[place], ends[place]), pa.array([""] * len(totals))])
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(np.concatenate([spoken[place], np.arange(len(totals))]))), pa.array(np.append(unique, np.zeros(len(totals), np.uint64)).view(np.int64)),
                 texts, pa.array(np.concatenate([times, totals]))], ["lang", "word", "text", "n"])


def _pair_counts(batches, frequent: np.ndarray):
    """Sums of equal pairs of frequent words in each run of texts."""
    for batch in batches:
        for *_, words, _, followed in _tokens(batch):
            known = frequent[_places(words)]
            both = followed & known & np.append(known[1:], False)
            unique, times = np.unique(_pair_names(words)[both], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(times)], ["pair", "n"])


def _windows(batches, frequent_pairs: np.ndarray):
    """Sums of equal windows of two words or more in each run of texts; 0 fills up a window after its last word."""
    for batch in batches:
        for *_, words, _, followed in _tokens(batch):
            on = followed & frequent_pairs[_places(_pair_names(words))]
            windows = np.zeros((LONGEST, len(words)), np.uint64)
            windows[0], name, reaches = words, mix64(words), np.ones(len(words), bool)
            for k in range(1, min(LONGEST, len(words))):
                reaches = reaches[:-1] & on[k - 1: -1]
                windows[k, :-k] = np.where(reaches, words[k:], 0)
                name = mix64(name + windows[k])
            leads = np.flatnonzero(windows[1])
            _, place, times = np.unique(name[leads], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*[pa.array(w[leads[place]].view(np.int64)) for w in windows], pa.array(times)], [*WORDS, "n"])


def _filter(names: DataFrame, column: str) -> np.ndarray:
    """A table of ``FILTER_PLACES`` truth values: whether any of the names has this place."""
    place = F.col(column).bitwiseAND(FILTER_PLACES - 1)
    taken = names.select(place.cast("int").alias("place")).distinct().toArrow()["place"].to_numpy()
    table = np.zeros(FILTER_PLACES, bool)
    table[taken] = True
    return table


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to five words (as names) with their count ``f`` of at least ``least``; and the words.

    ``docs`` has the columns ``lang`` and ``text``. The words table holds ``lang``,
    ``word`` (its name), ``text`` and ``n``; the word 0 stands for all of a language.
    """
    context = docs.sparkSession.sparkContext
    counted = docs.mapInArrow(_word_counts, "lang string, word long, text string, n long").groupBy("lang", "word", "text").agg(F.sum("n").alias("n"))
    words = materialize(counted.where((F.col("n") >= least) | (F.col("word") == 0)), "frequent-words")
    known = context.broadcast(_filter(words.where("word != 0"), "word"))

    pairs = docs.mapInArrow(lambda batches: _pair_counts(batches, known.value), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    known_pairs = context.broadcast(_filter(pairs.where(F.col("n") >= least), "pair"))

    columns = ", ".join(f"{c} long" for c in (*WORDS, "n"))
    windows = docs.mapInArrow(lambda batches: _windows(batches, known_pairs.value), columns)
    summed = docs.sparkSession.sql(
        "SELECT w1, w2, w3, w4, w5, sum(n) AS f FROM {windows} GROUP BY w1, w2, ROLLUP (w3, w4, w5) HAVING sum(n) >= {least}", windows=windows, least=least
    )
    # A beginning that ends in a filled-up place is a shorter phrase's, which has a row of its own.
    longer = summed.select(F.array_compact(F.array(*WORDS)).alias("phrase"), "f").where(F.element_at("phrase", -1) != 0)
    single = words.where("word != 0").select(F.array("word").alias("phrase"), F.col("n").alias("f"))
    return materialize(longer.unionByName(single), "frequent-phrases"), words


def _in_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``lang`` and ``text`` to phrases of named words."""
    named = phrases.select("phrase", F.posexplode("phrase").alias("at", "word")).join(words.select("word", "lang", "text"), "word")
    texts = named.groupBy("phrase").agg(F.max("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "text"))).alias("words"))
    return phrases.join(texts.select("phrase", "lang", F.array_join("words.text", " ").alias("text")), "phrase")


def _loosest_cut(candidates: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the lowest score of all ways to cut a phrase in two, with the counts ``l`` and ``r`` of its halves; the first of equal ones."""
    cuts = candidates.join(totals, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    half = lambda side: phrases.select(F.col("phrase").alias(f"_{side}"), F.col("f").alias(side))
    cuts = cuts.withColumns({"_l": F.slice("phrase", F.lit(1), F.col("k")), "_r": F.slice("phrase", F.col("k") + 1, F.size("phrase"))})
    halves = cuts.join(half("l"), "_l").join(half("r"), "_r")
    # Products pass 64 bits; decimals keep them exact.
    score = F.expr("(CAST(f AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(15, 0)) * 1000BD) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(18, 0)))")
    return halves.groupBy("phrase", "lang", "text", "f", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _inner_phrases(phrases: DataFrame, longest: int = LONGEST) -> DataFrame:
    """The phrases of two words or more inside longer ones, with the greatest count ``around`` of those."""
    spans = [F.struct(F.lit(start + 1).alias("start"), F.lit(size).alias("size")) for size in range(2, longest) for start in range(longest - size + 1)]
    span = F.explode(F.filter(F.array(*spans), lambda s: (s["size"] < F.size("phrase")) & (s["start"] + s["size"] - 1 <= F.size("phrase"))))
    inside = phrases.where(F.size("phrase") > 2).select("phrase", "f", span.alias("span"))
    return inside.groupBy(F.slice("phrase", F.col("span.start"), F.col("span.size")).alias("phrase")).agg(F.max("f").alias("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: rank, phrase, counts of it (``a``), its halves (``l``, ``r``) and all words (``n``), and score.

    The score of a cut is how many times as often as by chance its halves meet,
    in thousandths, rounded down. ``docs`` has the columns ``lang`` and ``text``.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    phrases, words = frequent_phrases(rows, least)
    around = _inner_phrases(phrases)
    lasting = phrases.where(F.size("phrase") > 1).join(around, "phrase", "left").where(
        F.col("around").isNull() | (100 * F.col("around") < ABSORBED_PERCENT * F.col("f"))
    )
    named = _in_words(lasting.select("phrase", "f"), words.where("word != 0"))
    scored = _loosest_cut(named, phrases, words.where("word = 0").select("lang", "n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "text")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")).select("lang", "text"))
