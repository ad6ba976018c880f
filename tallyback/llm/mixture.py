"""Mixing documents to target weights along a tree of domains, languages and sources.

The token budget flows down the tree by weight. A branch that can't use its part, because
all its documents, each read as often as allowed, have fewer tokens, leaves the rest to its
siblings; only what a whole family can't use goes to its parent's siblings. Each leaf then
reads its documents epoch by epoch, every epoch in a seeded order of its own, and stops
with the document that reaches its budget.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.sources.store import stored

LEVELS = ("domain", "lang", "source")
EPOCHS = 3
SEED = 17
#: Unless given, siblings' weights are their tokens to this power, so small ones gain.
FLATTENING = 0.7
#: Documents of a leaf that are put in order together; a larger leaf has more parts.
PART_ROWS = 1_024
#: Tasks among which a leaf's documents are dealt to meet its budget.
SPREAD = 64
#: Words from which a text is long-form, and an article.
LONG_FORM, ARTICLE = 1_000, 100
WEIGHTS = {("long_form",): 0.4, ("article",): 0.5, ("short_form",): 0.1}
SPAN = float(1 << 52)


def word_count(text: Column) -> Column:
    """Runs without white space; none for a null or blank text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def form(words: Column) -> Column:
    """A text's domain, by its length."""
    return F.when(words >= LONG_FORM, "long_form").when(words >= ARTICLE, "article").otherwise("short_form")


def parent_of(path: tuple[str, ...]) -> str:
    return "\0".join(path[:-1])


def branch_weights(leaves: DataFrame, weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Leaves that take part, with `given1`, `left1` and so on for each level of the tree.

    given is the branch's own weight, if it has one, and left what the weights of its siblings leave
    of 1. Leaves are out if a branch above them has a weight of 0, or none where nothing is left.
    """
    spark = leaves.sparkSession
    taken: dict[str, float] = {}
    for path, weight in weights.items():
        taken[parent_of(path)] = taken.get(parent_of(path), 0.0) + weight
    given = spark.createDataFrame([("\0".join(p), float(w)) for p, w in weights.items()], "branch string, given double")
    left = spark.createDataFrame([(p, max(0.0, round(1 - w, 9))) for p, w in taken.items()], "branch string, left double")
    for depth in range(1, len(LEVELS) + 1):
        for table, value, path in ((given, "given", branch(depth)), (left, "left", branch(depth - 1))):
            named = F.broadcast(table.select(F.col("branch").alias("_branch"), F.col(value).alias(f"{value}{depth}")))  # as given in the call
            leaves = leaves.join(named, path == F.col("_branch"), "left").drop("_branch")
        leaves = leaves.where(F.coalesce(f"given{depth}", f"left{depth}", F.lit(1.0)) > 0)
    return leaves


def branch(depth: int) -> Column:
    """The path of a leaf's branch at a depth; the root's is empty."""
    return F.concat_ws("\0", *LEVELS[:depth]) if depth else F.lit("")


def granted(leaves: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Each leaf's tokens to read, `grant`, from its own `tokens` and the weights above it.

    Siblings without a weight share what the others leave, by size. In each family, branches run
    full in the order of capacity over weight. The first that doesn't sets the rate at which
    it and all later ones get tokens by weight.
    """
    parents = leaves.sparkSession.createDataFrame([("", float(budget))], "parent string, budget double")
    for depth in range(1, len(LEVELS) + 1):
        weight = [F.first(f"{c}{depth}").alias(c) for c in ("given", "left")]
        nodes = leaves.groupBy(branch(depth).alias("path"), branch(depth - 1).alias("parent")).agg(F.sum("tokens").alias("tokens"), *weight).where("tokens > 0")
        family = Window.partitionBy("parent")
        flat = F.when(F.col("given").isNull(), F.pow("tokens", F.lit(FLATTENING)))
        nodes = nodes.withColumn("weight", F.coalesce("given", F.coalesce("left", F.lit(1.0)) * flat / F.sum(flat).over(family)))
        nodes = nodes.withColumn("capacity", F.col("tokens") * float(epochs)).join(parents, "parent")
        order = family.orderBy(F.col("capacity") / F.col("weight"), "path")
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        used, rest = F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0)), F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("budget") - used) / rest)
        unfilled = F.col("rate") * F.col("weight") < F.col("capacity")
        nodes = nodes.withColumn("rate", F.max(F.when(unfilled, F.col("rate"))).over(family))
        grant = F.coalesce(F.least("capacity", F.col("rate") * F.col("weight")), "capacity")
        parents = nodes.select(F.col("path").alias("parent"), grant.alias("budget"))
    return parents.select(F.col("parent").alias("path"), F.col("budget").alias("grant"))


def place(key: Column, epoch: Column, seed: int) -> Column:
    """A document's place, from 0 to 1, in an epoch's order."""
    return F.shiftrightunsigned(F.xxhash64(key, epoch.cast("int"), F.lit(seed)), 12).cast("double") / SPAN


def spread(budgets: DataFrame) -> DataFrame:
    """The leaves' few rows, once for each share of their documents."""
    return budgets.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))


def mixed(
    documents: DataFrame,
    domain: Column,
    tokens: Column,
    weights: Mapping[tuple[str, ...], float],
    budget: float | None = None,
    epochs: int = EPOCHS,
    seed: int = SEED,
    column: str = "mixture",
) -> DataFrame:
    """Documents drawn to the weights: all their columns, and a struct `mixture`, or called `column`.

    domain and tokens are expressions over the documents. weights has target shares by path,
    such as ("article", "en"). A weight of 0 leaves a branch out, and branches without one share what
    their siblings' weights leave of 1, by size. The budget is in tokens, and is all that the
    branches taking part have unless given. mixture has domain, lang,
    source, tokens and epoch, and a document is repeated with each epoch that reads it. A
    column already called that is replaced.

    A null level is a branch with an empty name. Documents without tokens come along where
    the order meets them. Rows equal in all of doc_id and text share their place, so a
    leaf's end takes all or none of them. An empty table gives no rows.
    """
    levels = [F.coalesce(c.cast("string"), F.lit("")) for c in (domain, F.col("lang"), F.col("source"))]
    size = F.coalesce(tokens.cast("long"), F.lit(0))
    columns = [c for c in documents.columns if c != column]
    rows = documents.select(
        F.struct(*columns).alias("row"),
        F.concat_ws("\0", *levels).alias("path"),
        F.struct(*[c.alias(n) for c, n in zip(levels, LEVELS, strict=True)], size.alias("tokens")).alias("leaf"),
        F.xxhash64("doc_id", "text").alias("key"),
    ).withColumn("share", F.pmod("key", F.lit(SPREAD)).cast("int"))
    narrow = stored(rows.select("path", "leaf.*", "key", "share"))
    leaves = narrow.groupBy("path", *LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    leaves = stored(branch_weights(leaves, weights))
    available = leaves.agg(F.sum("tokens")).first()[0] or 0
    grants = granted(leaves, available if budget is None else budget, epochs).join(leaves.select("path", "tokens", "n"), "path")
    whole = F.least(F.floor(F.col("grant") / F.col("tokens")), F.lit(epochs)).cast("int")
    plan = stored(
        grants.select("path", whole.alias("whole"), (F.col("grant") - whole * F.col("tokens")).alias("rest"), F.ceil(F.col("n") / PART_ROWS).alias("parts"))
    )

    last = narrow.join(spread(plan.where("rest >= 1")), ["path", "share"]).withColumn("place", place(F.col("key"), F.col("whole"), seed))
    last = last.withColumn("part", F.floor(F.col("place") * F.col("parts")))
    in_order = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = last.groupBy("path", "part", "rest").agg(F.sum("tokens").alias("tokens")).withColumn("before", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)))
    ends = sums.where("before < rest and before + tokens >= rest").select("path", "part", "before")
    within = Window.partitionBy("path").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cut = last.join(ends, ["path", "part"]).groupBy("path", "place", "rest", "before").agg(F.sum("tokens").alias("tokens"))
    cut = cut.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    cuts = cut.where("before < rest").groupBy("path").agg(F.max("place").alias("cut"))

    # Stored, so that Spark knows how few rows these are and needn't shuffle the texts to meet them.
    budgets = stored(plan.select("path", "whole").join(cuts, "path", "left").withColumn("cut", F.coalesce("cut", F.lit(-1.0))))
    in_last = place(F.col("key"), F.col("whole"), seed) <= F.col("cut")
    drawn = rows.join(spread(budgets), ["path", "share"]).withColumn("times", F.col("whole") + in_last.cast("int"))
    read = drawn.where("times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    return read.select("row.*", F.struct("leaf.*", "epoch").alias(column))


def mixed_by_form(documents: DataFrame, column: str = "mixture") -> DataFrame:
    """Documents mixed by length, language and source, with words as tokens."""
    words = word_count(F.col("text"))
    return mixed(documents, form(words), words, WEIGHTS, column=column)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to the target weights, with the branch and epoch of each."""
    return mixed_by_form(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "mixture.*", "text")
