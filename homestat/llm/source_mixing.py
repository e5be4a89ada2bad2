"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent below one and the
results are normalised, which lifts small sources. The exponent is bisected
until the mixture reaches a wanted entropy or until some source would repeat
more often than allowed. The weights become whole and partial passes over each
source: every document appears once for each whole pass, and a partial pass
takes documents in a random order up to its budget of tokens. The copies are
dealt into blocks that each hold the sources at about their weights.

The largest source is passed once, so no document is lost. Sources are never
gathered: the driver sees only sums over all of them.

Defined results: rows without a source are a source of their own; a null or
empty text counts as one token, its end; repeated rows stay or go together in
a partial pass; an empty table gives an empty mixture. Other columns pass
through, but for those named ``epoch`` and ``block``, which are replaced.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.session import materialize, table_path

BLOCK_TOKENS = 1_000_000
MAX_REPEATS = 2.0
#: Each pass over the sources tries this many exponents at once, as four steps of bisection would.
_TRIALS = 15
_PASSES = 6


def count_tokens(text: Column) -> Column:
    """Words of a text and its end."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long") + 1


def find_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None) -> float:
    """Bisect for the exponent over a table of sources and their ``all_tokens``.

    With ``min_entropy`` (in nats): the largest exponent whose mixture has it,
    or 0 where even equal weights lack it. Otherwise: the smallest exponent at
    which no source repeats more than ``max_repeats`` times as often as the
    largest one.
    """
    total = sources.agg(F.sum("all_tokens").cast("double").alias("all"), F.max("all_tokens").cast("double").alias("most"), F.min("all_tokens").cast("double").alias("least")).first()
    if not total["all"]:
        return 1.0
    share = F.col("all_tokens") / total["all"]
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        trials = [low + (high - low) * (i + 1) / (_TRIALS + 1) for i in range(_TRIALS)]
        if min_entropy is None:
            reached = [(total["least"] / total["most"]) ** (a - 1) > max_repeats for a in trials]
        else:
            # The entropy of weights w / W is log W - sum(w log w) / W.
            sums = sources.agg(*[x for a in trials for x in (F.sum(share**a), F.sum(share**a * a * F.log(share)))]).first()
            entropies = [math.log(w) - v / w for w, v in zip(sums[::2], sums[1::2], strict=True)]
            reached = [h >= min_entropy for h in entropies]
        n = sum(reached)  # true for the smaller exponents only
        low, high = [low, *trials][n], [*trials, high][n]
    return low if min_entropy is not None else high


#: Columns that the mixture adds to documents, for good or on the way.
OWN_COLUMNS = ("epoch", "block", "_name", "_passes", "_whole", "_last")


def source_name(source: Column) -> Column:
    """A name that is never null: documents without a source have one too."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def plan_mixture(sizes: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per source of a written table (``name``, ``key``, ``tokens``): weight, passes, and where the partial pass ends.

    ``key`` tells documents apart. A partial pass is a random order of the
    source, cut into blocks of about ``block_tokens``; running sums over the
    blocks find the one in which the budget ends, and only that one is summed
    document by document.
    """
    sources = materialize(sizes.groupBy("name").agg(F.sum("tokens").alias("all_tokens")), "sources")
    exponent = find_exponent(sources, max_repeats, min_entropy)
    raised = F.pow(F.col("all_tokens").cast("double"), F.lit(exponent))
    most, weights = sources.agg(F.max("all_tokens").cast("double"), F.sum(raised)).first()
    passes = F.pow(F.col("all_tokens") / F.lit(most), F.lit(exponent - 1))
    plan = sources.select(
        "name", "all_tokens", (raised / F.lit(weights)).alias("weight"), passes.alias("passes"), F.floor(passes).cast("int").alias("whole_passes")
    )
    draw = draw_order(F.col("key"), F.col("whole_passes") + 1)
    drawn = sizes.join(plan, "name").select(
        "name", "tokens", draw.alias("draw"), F.floor(draw * F.ceil(F.col("all_tokens") / block_tokens)).alias("block"),
        ((F.col("passes") - F.col("whole_passes")) * F.col("all_tokens")).alias("budget"),
    )
    blocks = drawn.groupBy("name", "block").agg(F.sum("tokens").alias("in_block"), F.first("budget").alias("budget"))
    so_far = F.sum("in_block").over(Window.partitionBy("name").orderBy("block").rowsBetween(Window.unboundedPreceding, 0))
    last = blocks.withColumn("before", so_far - F.col("in_block")).where("before <= budget and budget < before + in_block")
    # A range takes documents with the same draw together.
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("name", "block").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    ending = drawn.join(last.select("name", "block", "before"), ["name", "block"]).withColumn("taken", upto <= F.col("budget"))
    # Documents of earlier blocks have smaller draws, so one number for each source tells which are taken.
    cut = F.coalesce(F.max(F.when(F.col("taken"), F.col("draw"))), F.min("draw") - F.lit(2.0**-53))
    return plan.join(ending.groupBy("name").agg(cut.alias("last_draw")), "name")


def draw_order(key: Column, epoch: Column) -> Column:
    """Place from 0 to 1 of a document in the random order of a pass."""
    return F.shiftrightunsigned(F.xxhash64(key, epoch.cast("int")), 11) / F.lit(2.0**53)


def mix_sources(docs: DataFrame, source_col: str = "source", key_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK_TOKENS, **target) -> DataFrame:
    """The documents as often as the mixture has them, with ``epoch`` (from 1) and ``block`` in training order.

    ``target`` is ``max_repeats`` or ``min_entropy``. The texts are not shuffled:
    each row is compared with the few numbers that the plan has for its source.
    """
    clashing = {c: f"{c}_{uuid.uuid4().hex}" for c in OWN_COLUMNS if c in docs.columns}
    if clashing:
        mixed = mix_sources(docs.withColumnsRenamed(clashing), source_col, key_col, text_col, block_tokens, **target)
        replaced = [clashing.pop(c) for c in ("epoch", "block") if c in clashing]
        return mixed.drop(*replaced).withColumnsRenamed({new: c for c, new in clashing.items()})
    name = source_name(F.col(source_col))
    sizes = docs.select(name.alias("name"), F.col(key_col).alias("key"), count_tokens(F.col(text_col)).alias("tokens"))
    plan = materialize(plan_mixture(materialize(sizes, "document-sizes"), block_tokens=block_tokens, **target), "mixture")
    n_blocks = plan.agg(F.ceil(F.coalesce(F.sum(F.col("all_tokens") * F.col("passes")), F.lit(0)) / block_tokens)).first()[0]
    named = plan.select(F.col("name").alias("_name"), F.col("passes").alias("_passes"), F.col("whole_passes").alias("_whole"), F.col("last_draw").alias("_last"))
    in_partial_pass = draw_order(F.col(key_col), F.col("_whole") + 1) <= F.col("_last")
    epochs = F.explode(F.sequence(F.lit(1), F.col("_whole") + in_partial_pass.cast("int")))
    copies = docs.join(named, name == F.col("_name")).select(*docs.columns, "_passes", epochs.alias("epoch"))
    progress = (F.col("epoch") - 1 + draw_order(F.col(key_col), F.col("epoch"))) / F.col("_passes")
    block = F.least(F.floor(progress * n_blocks), F.lit(n_blocks - 1)).alias("block")
    return copies.select(*docs.columns, "epoch", block)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a document in the mixture of sources, with its pass and block."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=MAX_REPEATS).select("doc_id", "source", "epoch", "block")
