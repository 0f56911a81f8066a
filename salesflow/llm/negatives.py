"""Hard negatives for training embeddings: rows of other labels that score almost as high with an
anchor as rows of its own label do.

The vectors lie in a packed R-tree. Sorting by one coordinate, cutting into slabs and sorting
each by the next (sort-tile-recursive packing) gives tiles, which are subtrees of one label each.
Within a tile, a box's least and greatest coordinates bound the inner product of an anchor with
everything in it. Each anchor takes boxes from a queue, the highest bound first, and passes over
those that lie outside its range of scores or strictly below the last row it still needs.

Anchors visit tiles in blocks, each pair of a block and a tile by itself, and the best rows of all
tiles are merged. Of rows with equal vectors and labels only the first few ids can ever be
returned, so they count as one with these ids."""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.tables import kept, limit_batches

#: Vectors of a tile, and of a box in it; boxes within the next larger one; anchors of a block.
_TILE, _BOX, _FAN, _BLOCK = 8192, 128, 8, 1024
#: Coordinates that a tile is cut by.
_CUTS = 3
_ANY = 1 << 62
_TILES = "label bigint, vectors array<bigint>, sizes array<int>, ids array<bigint>"


def quantised(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """`id`, `label` and `v`, the components times `scale`, rounded down, of all usable rows."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above all
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0) & finite)
    v = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    row = usable.select(F.col(key).cast("bigint").alias("id"), F.struct(F.col(label).cast("bigint").alias("label"), v.alias("v")).alias("r"))
    return row.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*")


def _first(rows: DataFrame, by: list[str], order: list[Column], n: int) -> DataFrame:
    """The first `n` rows of each group; Spark cuts the groups before it moves them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= n)


def _packed(vectors: np.ndarray, cuts: list[int]) -> np.ndarray:
    """The order of vectors in which every _BOX consecutive ones make a box."""
    pages = -(-len(vectors) // _BOX)
    order = np.argsort(vectors[:, cuts[0]], kind="stable") if cuts else np.arange(len(vectors))
    if len(cuts) < 2 or pages < 2:
        return order
    slab = -(-pages // int(np.ceil(pages ** (1 / len(cuts))))) * _BOX
    return np.concatenate([part[_packed(vectors[part], cuts[1:])] for part in np.split(order, range(slab, len(order), slab))])


def _tile(table: pa.Table) -> pa.Table:
    """One tile from its rows, in packed order."""
    vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    spread = np.argsort(-vectors.std(axis=0), kind="stable")[:_CUTS]
    order = _packed(vectors, spread.tolist())
    ids = table.column("ids").combine_chunks().take(pa.array(order))
    lists = vectors[order].ravel(), ids.value_lengths().to_numpy(), ids.flatten().to_numpy()
    return pa.table([table.column("label").slice(0, 1), *(pa.array([x], pa.list_(t)) for x, t in zip(
        lists, (pa.int64(), pa.int32(), pa.int64())))], ["label", "vectors", "sizes", "ids"])


def tiles(rows: DataFrame, copies: int) -> DataFrame:
    """The tree's tiles. Of equal rows, the first `copies` ids are held."""
    first = _first(rows, ["label", "v"], [F.col("id")], copies)
    members = kept(first.groupBy("label", "v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    slabs = int((members.count() / _TILE) ** 0.5) + 1
    x = [F.coalesce(F.get("v", F.lit(k)), F.lit(0)) for k in (0, 1)]
    bounds = members.select(x[0].alias("x")).approxQuantile("x", [k / slabs for k in range(1, slabs)], 0.01) if slabs > 1 else []
    slab = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b < x[0]))
    order = ["label", "size", "slab", "x", "ids"]
    placed = members.withColumns({"size": F.size("v"), "slab": slab, "x": x[1]})
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("tile", F.floor(F.monotonically_increasing_id() / _TILE))
    return placed.groupBy("label", "size", "tile").applyInArrow(_tile, _TILES)


class Tree:
    """The boxes of one tile, from small to large."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.ids = vectors, ids
        self.id_at = np.concatenate(([0], np.cumsum(sizes)))
        low, high, n = vectors, vectors, _BOX
        self.lows, self.highs, self.children = [], [], []
        before = 0
        while not self.lows or len(low) > 1:
            at = np.arange(0, len(low), n)
            first = before - len(low) if self.lows else 0
            self.children += [(first + int(a), first + min(int(a) + n, len(low))) for a in at]
            low, high, n = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), _FAN
            self.lows.append(low)
            self.highs.append(high)
            before += len(at)
        self.n_leaves = len(self.lows[0])
        self.low, self.high = np.concatenate(self.lows), np.concatenate(self.highs)

    def search(self, anchor: np.ndarray, own: int, most: list[float], least: list[float], windows: list[tuple[int, int]],
               n: int) -> Iterator[tuple[int, int, int]]:
        """The first `n` ids of each window of scores, as (window, id, score). `least` and `most` bound
        the scores of each box; `own` is left out."""
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed = [low for low, _ in windows]
        lowest, highest = min(needed), max(high for _, high in windows)
        root = len(most) - 1
        queue = [(-most[root], root)]
        while queue and -queue[0][0] >= lowest:
            bound, box = heapq.heappop(queue)
            if least[box] > highest or not any(-bound >= low and least[box] <= high for low, (_, high) in zip(needed, windows)):
                continue
            first, end = self.children[box]
            if box >= self.n_leaves:
                for child in range(first, end):
                    heapq.heappush(queue, (-most[child], child))
                continue
            scores = self.vectors[first:end] @ anchor
            near = np.flatnonzero((scores >= lowest) & (scores <= highest))
            if not len(near):
                continue
            rows = [(-int(scores[k]), i) for k in near.tolist()
                    for i in self.ids[self.id_at[first + k] : self.id_at[first + k + 1]].tolist() if i != own]
            for w, (_, high) in enumerate(windows):
                fitting = [r for r in rows if needed[w] <= -r[0] <= high]
                if fitting:
                    found[w] = heapq.nsmallest(n, found[w] + fitting)
                    if len(found[w]) == n:
                        needed[w] = -found[w][-1][0]
            lowest = min(needed)
        return ((w, i, -score) for w, rows in enumerate(found) for score, i in rows)


def _visit(same_label: bool, n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the anchors of a block find in a tile."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch.column(name)[k] for name in batch.schema.names}
            anchors = row["anchors"].values
            use = (anchors.field("label").to_numpy() == row["label"].as_py()) == same_label
            size = len(row["vectors"].values) // len(row["sizes"].values)
            use &= anchors.field("v").value_lengths().to_numpy() == size
            anchors = anchors.filter(pa.array(use))
            if not len(anchors):
                continue
            vectors = row["vectors"].values.to_numpy().reshape(-1, size)
            at = anchors.field("v").flatten().to_numpy().reshape(-1, size)
            if float(np.abs(vectors).max()) * float(np.abs(at).max()) * size < 2**53:  # then floats are exact, and faster
                vectors, at = vectors.astype(np.float64), at.astype(np.float64)
            tree = Tree(vectors, row["sizes"].values.to_numpy(), row["ids"].values.to_numpy())
            up, down = np.maximum(at, 0), np.minimum(at, 0)
            most, least = up @ tree.high.T + down @ tree.low.T, up @ tree.low.T + down @ tree.high.T
            windows = anchors.field("windows").to_pylist()
            out = [(own, windows[a][w]["high"], windows[a][w]["low"], i, score) for a, own in enumerate(anchors.field("id").to_pylist())
                   for w, i, score in tree.search(at[a], own, most[a].tolist(), least[a].tolist(),
                                                  [(x["low"], x["high"]) for x in windows[a]], n)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["anchor", "high", "low", "id", "score"])


def _search(tree: DataFrame, anchors: DataFrame, same_label: bool, n: int) -> DataFrame:
    """The first `n` rows for each anchor (`id`, `label`, `v`) and each of its `windows`."""
    blocks = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(anchors.count() // _BLOCK + 1)).alias("block")).agg(
        F.collect_list(F.struct("id", "label", "v", "windows")).alias("anchors"))
    # Every block goes to every slot, and a slot holds about one tile. Both sides are far larger in memory
    # than Spark expects from their files, so neither may be broadcast through the driver.
    slots = max(tree.count(), 1)
    pairs = tree.withColumn("slot", F.pmod(F.xxhash64("label", "ids"), F.lit(slots))).hint("merge").join(
        blocks.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slots - 1).cast("bigint")))), "slot")
    found = pairs.select("label", "vectors", "sizes", "ids", "anchors").mapInArrow(
        functools.partial(_visit, same_label, n), "anchor bigint, high bigint, low bigint, id bigint, score bigint")
    return _first(found, ["anchor", "high", "low"], [F.col("score").desc(), F.col("id")], n)


def mine(rows: DataFrame, anchors: Column, key: str = "id", vector: str = "embedding", label: str = "label", scale: int = 256,
         positives: int = 5, negatives: int = 3, low: Fraction = Fraction(1, 2), high: Fraction = Fraction(19, 20)) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives by `rank` from 1: `anchor_id`,
    `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Scores are inner products of the components times `scale`, rounded down; higher ones come first,
    ties by the smaller key. Positives are an anchor's first rows of its own label, negatives the first
    of other labels that score from `low` to `high` (0 < low <= high) times as much as the positive. `anchors` is a
    condition on the column `id`, the key as an integer.

    Rows with a NULL key or label, an empty or NULL vector, or a component that is NULL or not
    finite take no part. Of rows with one key the least by label and vector counts. Vectors of
    different lengths do not meet. Anchors without positives or negatives give no rows. Other columns
    are not returned."""
    limit_batches(rows.sparkSession)
    points = kept(quantised(rows, key, vector, label, scale), "points")
    tree = kept(tiles(points, max(positives + 1, negatives)), "vector-tiles")
    asking = points.where(anchors)
    everything = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    near = kept(_search(tree, asking.withColumn("windows", everything), True, positives).select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # In whole numbers, as scores can be large. Below 0, no score lies between the bounds.
    near = near.where("positive_score >= 0").withColumn("window", F.expr(
        f"struct((cast(positive_score as decimal(20)) * {low.numerator} + {low.denominator - 1}) div {low.denominator} as low, "
        f"(cast(positive_score as decimal(20)) * {high.numerator}) div {high.denominator} as high)"))
    windows = near.where("window.low <= window.high").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("window").alias("windows"))
    found = _search(tree, asking.join(windows, "id"), False, negatives)
    found = found.select(F.col("anchor").alias("anchor_id"), F.struct("low", "high").alias("window"), "rank",
                         F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
