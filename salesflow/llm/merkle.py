"""A manifest of a dataset as a tree of hashes: one root for all rows, and for each row the proof
that it belongs to it.

The rows of each group, in the order of their keys, are the leaves of a tree whose root is the
group's; these roots are the leaves of the dataset's tree. In both, every RUN consecutive nodes
hash to a parent until one node remains.

An aligned block of RUN ** DEPTH leaves keeps each of its levels as one string of hex digests. Parents
are hashes of its substrings of fixed width, and the siblings of a node are what stands left and
right of it in its own. The roots of blocks are leaves again, until a group has one block; proofs
then grow on the way back down. So no task holds more than a block, whatever the size of a group."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.tables import kept

#: Nodes of a parent, and levels of a block. The proofs of a block's leaves take some 500 KB.
RUN, DEPTH = 16, 2
_WIDTH = 64
PROOF = "array<struct<left: string, right: string>>"


def leaf_hash(*values: Column) -> Column:
    """The hash of a row's values. Each counts with its length, so no two rows of different values
    are hashed as the same text; NULL and an empty text differ."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof as one text, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with `i`, their number within `g` from 0, and `n`, the number of rows of `g`. Ranges of
    like size are numbered by themselves, also within one large group."""
    rows = kept(rows.repartitionByRange("g", *order).withColumn("part", F.spark_partition_id()), "leaves-in-order")
    whole = Window.partitionBy("g")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("g", "part").count().select(
        "g", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"), F.sum("count").over(whole).alias("n"))
    within = F.row_number().over(Window.partitionBy("g", "part").orderBy(*order))
    return (rows.withColumn("i", within - F.lit(1).cast("bigint")).join(parts, ["g", "part"])
            .withColumn("i", F.col("i") + F.col("before")).drop("part", "before"))


def _part(level: Column, first: Column, count: Column) -> Column:
    """Some digests of a level."""
    return F.substring(level, (first * _WIDTH + 1).cast("int"), (count * _WIDTH).cast("int"))


def _blocks(nodes: DataFrame, run: int, depth: int) -> DataFrame:
    """Blocks `g`, `block` of nodes (`g`, `i`, `n`, `node`, `row`), with their levels `l0`, `l1`... and `top`.
    A block that is all of its group ends where one node remains; the others have all levels."""
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (_WIDTH * run)).cast("int") - 1)
        return F.array_join(F.transform(runs, lambda k: F.sha2(_part(level, k * run, F.lit(run)), 256)), "").cast("binary")

    block = F.floor(F.col("i") / run**depth)
    out = nodes.groupBy("g", block.alias("block")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "node", "row"))).alias("rows"))
    out = out.withColumn("l0", F.array_join("rows.node", "").cast("binary")).withColumn("rows", F.col("rows.row"))
    for k in range(depth):
        level = F.col(f"l{k}")
        ends = (F.col("n") <= run**depth) & (F.octet_length(level) == _WIDTH)
        out = out.withColumn(f"l{k + 1}", F.when(~ends, parents(level)))
    return out.withColumn("top", F.coalesce(*(F.col(f"l{k}") for k in range(depth, -1, -1))).cast("string"))


def _proof(at: Column, run: int, depth: int) -> Column:
    """The siblings, up to the block's top, of the node that stands at `at` in the block."""
    levels = []
    for k in range(depth):
        level, place = F.col(f"l{k}"), F.floor(at / run**k)
        first = place - place % run
        levels.append(F.when(F.col(f"l{k + 1}").isNotNull(), F.struct(
            _part(level, first, place - first).cast("string").alias("left"),
            _part(level, place + 1, first + run - 1 - place).cast("string").alias("right"))))
    return F.filter(F.array(*levels), lambda s: s.isNotNull())


def _stages(nodes: DataFrame, run: int, depth: int) -> list[DataFrame]:
    """The blocks of all nodes, those of their tops, and so on, until each group has one block."""
    stages = []
    while True:
        stages.append(kept(_blocks(nodes, run, depth), "hash-blocks"))
        more = stages[-1].where(F.col("n") > run**depth)
        if more.isEmpty():
            return stages
        nodes = more.select("g", F.col("block").alias("i"), F.ceil(F.col("n") / run**depth).alias("n"),
                            F.col("top").alias("node"), F.lit(None).cast("int").alias("row"))


def _tops(stages: list[DataFrame], run: int, depth: int) -> DataFrame:
    """The root of each group, and the stage that has it."""
    tops = [blocks.where(F.col("n") <= run**depth).select("g", "top", F.lit(k).alias("stage")) for k, blocks in enumerate(stages)]
    return functools.reduce(DataFrame.unionByName, tops)


def _with_proofs(stages: list[DataFrame], tops: DataFrame, run: int, depth: int) -> DataFrame:
    """`row`, `proof` and `roots` of each leaf. `tops` has `g`, `stage`, `roots` and `above`, the proof of the
    group's root."""
    placed = None
    for k, blocks in reversed(list(enumerate(stages))):
        above = tops.where(F.col("stage") == k).select("g", F.lit(0).cast("bigint").alias("block"), "roots", "above")
        if placed is not None:
            above = above.unionByName(placed.select("g", (F.col("block") * run**depth + F.col("at")).alias("block"),
                                                    "roots", F.col("proof").alias("above")))
        # All proofs of a block are made before its rows part, as each part would carry all levels.
        leaves = F.transform("rows", lambda row, at: F.struct(
            at.alias("at"), row.alias("row"), F.concat(_proof(at, run, depth), F.col("above")).alias("proof")))
        placed = blocks.join(above, ["g", "block"]).select("g", "block", "roots", F.explode(leaves).alias("leaf")).select("g", "block", "roots", "leaf.*")
    return placed.select("row", "proof", "roots")


def prove(rows: DataFrame, key: str, group: str, leaf: str = "leaf", run: int = RUN, depth: int = DEPTH) -> DataFrame:
    """Adds `subroot` (the root of the row's group), `root` (the dataset's) and `proof`, the siblings left
    and right of the row's node on each level from its leaf to the root.

    `leaf` is the hash of each row and `group` a text. Rows are ordered by `key`, those of equal keys by
    their hashes; groups by their bytes; NULL comes first in both. Rows equal in all columns are leaves of
    their own. A row alone in its group is the group's root. An empty table gives an empty result. All
    columns travel with the hashes, so leave out texts; those with the added names are replaced."""
    rows = rows.drop("subroot", "root", "proof")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("g"), F.col(key).alias("key"),
                         F.col(leaf).alias("node"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    stages = _stages(_numbered(kept(leaves, "leaves"), ["key", "node"]), run, depth)
    groups = _tops(stages, run, depth).select(F.lit("").alias("g"), F.col("g").alias("key"), F.col("top").alias("node"),
                                              F.struct("g", "top", "stage").alias("row"))
    above = _stages(_numbered(groups, ["key"]), run, depth)
    root = _tops(above, run, depth).select("g", "stage", F.col("top").alias("roots"), F.array().cast(PROOF).alias("above"))
    tops = kept(_with_proofs(above, root, run, depth).select(
        "row.g", "row.stage", F.struct(F.col("row.top").alias("subroot"), F.col("roots").alias("root")).alias("roots"),
        F.col("proof").alias("above")), "group-proofs")
    return _with_proofs(stages, tops, run, depth).select("row.*", "roots.*", "proof")
