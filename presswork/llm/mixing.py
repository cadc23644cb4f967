"""Mix sources to target weights by Pareto order sampling.

Every source gets a target size. A document is taken once for each whole time
that the target holds its source (certain copies), and once more if it is drawn
for the remaining fraction. Long documents are somewhat likelier to be drawn,
as they have more context to learn from. For the draw, documents are ranked by
the odds of a random number divided by their inclusion odds, and the lowest are
taken until the source's target is met, so each source's size is fixed, not just
expected.
The random number is a hash of the document, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.storage import free_name, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
# Documents of a source are ranked in this many independent pieces.
PIECES = 4096


def word_count(text: Column | str) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Target size of each source of (source, source_size).

    The sources, in code-point order with null last, weigh ``weights`` in
    repetition and share ``share`` times the total size. No target exceeds
    ``most`` times its source: with the sources sorted by the size at which
    they reach that limit, one pass of running sums finds the common level of
    the sources below their limits.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(most))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    reached = F.coalesce(F.sum("limit").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (total - reached) / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    # the first source that does not reach its limit sets the level of all after it
    fits = limits.withColumn("own", F.when(F.col("limit") / F.col("weight") >= level, level))
    all_rows = full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = fits.withColumn("own", F.first("own", ignorenulls=True).over(all_rows))
    return found.select("source", "source_size", F.least("limit", F.coalesce(F.col("own") * F.col("weight"), "limit")).alias("target"))


def _pull(rows: DataFrame) -> DataFrame:
    """Add ``_pull`` to rows of (source, size), from -1 to 1: how much likelier a document is drawn for its size.

    Weighted by size, it is 0 on average in every source, so that the expected
    size of a draw is that of equal probabilities.
    """
    own = lambda table: F.col("source").eqNullSafe(F.col(table))
    means = rows.groupBy(F.col("source").alias("_a")).agg(F.avg("size").alias("_mean"))
    long = F.when(F.col("size") > 0, F.col("size") / (F.col("size") + F.col("_mean"))).otherwise(F.lit(0.0))
    marked = rows.join(means, own("_a")).withColumn("_long", long)
    total = F.sum("size")
    usual = marked.groupBy(F.col("source").alias("_b")).agg(F.when(total > 0, F.sum(F.col("size") * F.col("_long")) / total).otherwise(F.lit(0.0)).alias("_usual"))
    return marked.join(usual, own("_b")).withColumn("_pull", F.col("_long") - F.col("_usual")).drop("_a", "_b", "_mean", "_long", "_usual")


def pareto_copies(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``copies`` to ``rows`` of (source, size, draw): how often the mix takes each.

    ``draw`` is a number between 0 and 1, both excluded. Where a source is drawn
    for a fraction f, a document's inclusion probability is f + f (1 - f) times
    its pull, which always lies between 0 and 1.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(ratio).alias("_whole"), (ratio - F.floor(ratio)).alias("_odd")
    )
    known = _pull(rows).join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    out = (1 - F.col("_odd")) * (1 - F.col("_odd") * F.col("_pull"))
    included = F.col("_odd") * (1 + (1 - F.col("_odd")) * F.col("_pull"))
    odds = F.col("draw") / (1 - F.col("draw")) * out / included
    ranked = known.withColumn("_rank", F.when(F.col("_odd") > 0, odds).otherwise(F.col("draw")))
    ranked = ranked.withColumn("_piece", F.floor(F.lit(PIECES) * F.col("_rank") / (1 + F.col("_rank"))).cast("int"))
    sizes = ranked.groupBy(F.col("source").alias("_source"), F.col("_piece").alias("_at")).agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_source").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    inside = Window.partitionBy("source", "_piece").orderBy("_rank", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranked.withColumn("_upto", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_piece") == F.col("_at"))
    )
    middle = F.col("_start") + F.col("_upto") - F.col("size") / 2  # a document is in if most of it fits
    drawn = (F.col("_odd") > 0) & (middle <= F.col("target") - F.col("_whole") * F.col("source_size"))
    copies = (F.col("_whole") + drawn.cast("int")).cast("int")
    return placed.withColumn("copies", copies).drop("_pull", "_whole", "_odd", "_rank", "_piece", "_source", "_at", "_start", "_upto")


def _draw(seed: int) -> Column:
    """A number between 0 and 1 for each document, from its id and text."""
    steps = 1 << 52
    return (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(steps)) + 0.5) / F.lit(float(steps))


def _draws(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("size"), _draw(seed).alias("draw"))


def _mixed(docs: DataFrame, seed: int) -> DataFrame:
    rows = stored(_draws(docs, seed), "mix")
    return pareto_copies(rows, source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))


def mix_documents(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """The words that a mix takes from every document of the corpus folder ``root``."""
    mixed = _mixed(spark.read.parquet(f"{root}/documents.parquet"), seed)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mixed(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as it is taken, all columns unchanged."""
    draw, copies, copy = (free_name(docs, name) for name in ("_draw", "_copies", "_copy"))
    keys = _mixed(docs, seed).where("copies > 0").groupBy(F.col("draw").alias(draw)).agg(F.max("copies").alias(copies))
    taken = docs.withColumn(draw, _draw(seed)).join(keys, draw)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)
