"""A Merkle manifest of a table: one root that fixes every row, and a proof for each row.

Rows are leaves, in order, of one tree per group; each run of FAN nodes has their digest as its
parent, and the groups' tops have a tree of their own. A leaf's rank is written in digits. Within a block
of BLOCK leaves the digits are grouped away one after the other, each time nesting the children
in their parent, so one row ends up with the whole block. Unfolding it gives each leaf the
siblings on its way up, without joins. The blocks' tops are the leaves of the next tree up, and
only blocks, not leaves, are joined with what lies above them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.sources.store import stored

FAN = 2
#: Digits of a leaf's rank within its block, and the leaves of a block.
DIGITS = 10
BLOCK = FAN**DIGITS
#: What a document's leaf is made from.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_SIBLINGS = "array<struct<before:string,after:string>>"


def field(value: Column) -> Column:
    """A value with its length in bytes in front, which keeps neighbours apart; '-' for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    """The digest of a row's values."""
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(start: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings, from the lowest up."""
    return F.aggregate(siblings, start, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's `rank` from 0 within its group, and the group's `size`.

    Rows are sorted in ranges over all groups, so a large group is split. What precedes a range
    is added up from one row for each range and group.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id())
    ranges = stored(ranges.withColumn("_range", F.shiftright("_at", 33)))
    counts = ranges.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "size": F.sum("_n").over(Window.partitionBy(group))})
    rank = (F.col("_at") - F.col("_first") + F.col("_before")).alias("rank")
    return ranges.join(starts, [group, "_range"]).select(*rows.columns, rank, "size")


def nested(nodes: DataFrame, group: str, carried: list[str]) -> DataFrame:
    """One row for each group and block of ranks, with the block's tree nested in `node`.

    A node is a struct of its digest and its children. A level that a group doesn't need, as
    a single node is left before it, passes that node on as it is.
    """
    digits = [F.floor(F.col("rank") / FAN**k).cast("long") % FAN for k in range(DIGITS)]
    names = [f"digit{k}" for k in range(DIGITS)]
    top = F.floor(F.col("rank") / BLOCK).cast("long").alias("block")
    level = nodes.select(group, "size", top, *[d.alias(n) for d, n in zip(digits, names, strict=True)], F.struct("digest", *carried).alias("node"))
    level = level.repartition(group, "block")
    for k, digit in enumerate(names):
        run = F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("run")
        level = level.groupBy(group, "size", "block", *names[k + 1 :]).agg(run)
        children = F.transform("run", lambda c: c["node"])
        joined = F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256)
        digest = F.when(F.col("size") > FAN**k, joined).otherwise(children[0]["digest"])
        level = level.withColumn("node", F.struct(digest.alias("digest"), children.alias("children"))).drop("run")
    return level


def with_siblings(children: Column, above: Column, single: Column) -> Column:
    """Children as (node, siblings from it to the top); none are added where `single`."""

    def beside(low: Column, count: Column) -> Column:
        return F.array_join(F.transform(F.slice(children, low, count), lambda c: c["digest"]), "")

    def one(child: Column, at: Column) -> Column:
        own = F.struct(beside(F.lit(1), at).alias("before"), beside(at + 2, F.lit(FAN)).alias("after"))
        return F.struct(child.alias("node"), F.when(single, above).otherwise(F.concat(F.array(own), above)).alias("siblings"))

    return F.transform(children, one)


def unfolded(blocks: DataFrame) -> Column:
    """All leaves of a block's `node`, each with its siblings up to the top of its group."""
    start = F.array(F.struct(F.col("node"), F.col("siblings")))

    def down(level: Column, k: int) -> Column:
        return F.flatten(F.transform(level, lambda n: with_siblings(n["node"]["children"], n["siblings"], F.col("size") <= FAN**k)))

    return reduce(down, reversed(range(DIGITS)), start)


def climbed(nodes: DataFrame, group: str, carried: list[str], largest: int) -> DataFrame:
    """Add to each ranked node the `top` digest of its group's tree and its `siblings` on the way there.

    largest is the size of the largest group.
    """
    blocks = nested(nodes, group, carried)
    if largest <= BLOCK:
        above = blocks.withColumns({"top": F.col("node.digest"), "siblings": F.array().cast(NO_SIBLINGS)})
    else:
        blocks = stored(blocks)
        tops = blocks.select(group, F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), F.col("node.digest").alias("digest"))
        higher = climbed(tops.withColumn("block", F.col("rank")), group, ["block"], -(-largest // BLOCK))
        above = blocks.join(higher.select(group, "block", "top", "siblings"), [group, "block"])
    leaves = above.select(group, "top", F.explode(unfolded(above)).alias("leaf"))
    return leaves.select(group, "top", "leaf.node.*", "leaf.siblings")


def merkle_manifest(rows: DataFrame, fields: list[str], group: str, order: str, carried: dict[str, Column] | None = None) -> DataFrame:
    """A leaf, its group's root, the table's root and a proof for each row.

    Leaves are digests of `fields`, and ascend by `order` within each value of `group`; the
    groups' roots, in the order of their values, make the root. Returns `order`, the columns `carried`
    as computed from the row, leaf, subroot, root, and siblings: for each level, the digests before and
    after the node on the leaf's way up. `folded` turns a leaf and its siblings into the root.

    Nulls come first, as a group too. Rows equal in `order` are ordered by their digests, so the roots don't
    depend on how the rows are stored. Other columns are ignored, and an empty table gives no rows.
    """
    kept = {"order": F.col(order), **(carried or {})}
    key = F.concat(F.when(F.col(group).isNull(), "0").otherwise("1"), F.coalesce(F.col(group).cast("string"), F.lit("")))  # null before all others
    leaves = rows.select(key.alias("group"), leaf(*map(F.col, fields)).alias("digest"), F.struct(*[c.alias(n) for n, c in kept.items()]).alias("row"), kept["order"].alias("place"))
    leaves = stored(ranked(stored(leaves), "group", ["place", "digest"]).drop("place"))
    lower = stored(climbed(leaves, "group", ["row"], leaves.agg(F.max("size")).first()[0] or 0))
    groups = lower.groupBy(F.col("group").alias("name")).agg(F.first("top").alias("digest")).withColumn("group", F.lit(""))
    groups = stored(ranked(groups, "group", ["name"]))
    upper = climbed(groups, "group", ["name"], groups.count()).select(F.col("name").alias("group"), F.col("top").alias("root"), F.col("siblings").alias("higher"))
    return lower.join(upper, "group").select(
        F.col("row.order").alias(order),
        *[f"row.{n}" for n in carried or {}],
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("siblings", "higher").alias("siblings"),
    )


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in the manifest of all, and whether it still has the text and columns it fixes.

    To show that a change is noticed, a seventh of the documents is checked with n_chars one too high.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    changed = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in FIELDS])
    )
    proofs = merkle_manifest(documents, list(FIELDS), "lang", "doc_id", {"changed": changed})
    digests = F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), "")
    checked = proofs.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("siblings")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
