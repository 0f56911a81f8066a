"""Deals rows out to shards on a consistent-hash ring with bounded loads.

The ring is cut into cells. Each shard owns many virtual points on it, and a row belongs to
the shard of the next point clockwise from its cell. A shard takes no more rows than its
capacity; rows that find it full go on clockwise to the next shard with room. Capacities add
up to the number of rows and differ by one at most, so all shards are equally full, and
adding a shard moves little beyond what that shard takes over.

Only the number of rows in each cell comes to the driver: at most CELLS numbers, whatever
the size of the table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
POINTS = 256


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """The virtual points as (cell, shard), clockwise."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            at.setdefault(int.from_bytes(digest[:8], "big") % CELLS, shard)
    return sorted(at.items())


def deal(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Spans of each cell's rows as (cell, first, last, shard, slot of the first), given the
    number of rows in each cell. Rows of a cell are numbered from 0."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    points = ring(shards)
    owner, k = {}, 0
    for cell in sorted(counts):
        while k < len(points) and points[k][0] < cell:
            k += 1
        owner[cell] = k % len(points)
    spans = []
    waiting = [(cell, 0, counts[cell], owner[cell]) for cell in sorted(counts)]
    while waiting:  # all rows ask their next shard before any asks the one after it
        turned_away = []
        for cell, first, end, point in waiting:
            shard = points[point][1]
            taken = min(room[shard], end - first)
            if taken:
                room[shard] -= taken
                spans.append((cell, first, first + taken - 1, shard))
            if first + taken < end:
                while not room[points[point][1]]:
                    point = (point + 1) % len(points)
                turned_away.append((cell, first + taken, end, point))
        waiting = turned_away
    slots, out = [0] * shards, []
    for cell, first, last, shard in sorted(spans):
        out.append((cell, first, last, shard, slots[shard]))
        slots[shard] += last - first + 1
    return out


def assign(rows: DataFrame, shards: int, key: str, content: Column | None = None) -> DataFrame:
    """Adds `shard` (from 0) and `slot`, the row's gapless number within its shard.

    Rows are placed by the hash of `key`, and by that of `content` where the key is NULL.
    Rows equal in both take neighbouring slots. An empty table gives an empty result.
    Columns named `shard` or `slot` are replaced, all others pass through."""
    place = F.xxhash64(F.col(key))
    if content is not None:
        place = F.when(F.col(key).isNull(), F.xxhash64(content)).otherwise(place)
    placed = rows.drop("shard", "slot").withColumn("_place", place).withColumn("_cell", F.pmod("_place", F.lit(CELLS)))
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    spans = rows.sparkSession.createDataFrame(
        deal(counts, shards), "_cell bigint, _first bigint, _last bigint, shard int, _slot bigint")
    in_cell = Window.partitionBy("_cell").orderBy("_place", key)
    numbered = placed.withColumn("_row", F.row_number().over(in_cell) - F.lit(1).cast("bigint"))
    # At most CELLS spans and a few more for each shard that fills up.
    return (numbered.join(F.broadcast(spans), "_cell")
            .where(F.col("_row").between(F.col("_first"), F.col("_last")))
            .withColumn("slot", F.col("_slot") + F.col("_row") - F.col("_first"))
            .drop("_place", "_cell", "_row", "_first", "_last", "_slot"))
