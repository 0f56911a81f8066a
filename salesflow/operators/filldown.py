"""Fill blank fields from the nearest earlier row in file order.

Flattened exports write a parent's fields only on its first row. A row on which any field of
a parent is filled starts a new parent, and all fields of that row are carried together, so a
field that is blank there stays blank. Each file split is filled on its own; a
one-row-per-split summary then carries the last parent of earlier splits into rows at the
head of a split that have none yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_down(df: DataFrame, parents: Sequence[Sequence[str]], row: str = "_row") -> DataFrame:
    """Give every row the fields of its parents; blank fields become NULL.

    ``parents`` lists the columns of each parent. ``row`` is the position struct
    (file, block, pos) added by ``read_text_csv``.
    """
    filled = [c for columns in parents for c in columns]
    names = [f"_p{i}" for i in range(len(parents))]
    starts = []
    for name, columns in zip(names, parents):
        fields = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns]
        starts.append(F.when(F.coalesce(*fields).isNotNull(), F.struct(*fields)).alias(name))
    pos = F.col(f"{row}.pos")
    split = F.struct(F.col(f"{row}.file"), F.col(f"{row}.block")).alias("_split")
    marked = df.select(*[c for c in df.columns if c not in filled], split, *starts)
    w = Window.partitionBy("_split").orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumns({name: F.last(name, ignorenulls=True).over(w) for name in names})
    last = marked.groupBy("_split").agg(
        *[F.max_by(name, F.when(F.col(name).isNotNull(), pos)).alias(name) for name in names])
    # One row per file split: ordering them is a small window.
    ws = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select("_split", *[F.last(name, ignorenulls=True).over(ws).alias(f"_c{name}") for name in names])
    joined = local.join(carry, "_split", "left").withColumns(
        {name: F.coalesce(name, f"_c{name}") for name in names})
    source = {c: F.col(f"{name}.{c}") for name, columns in zip(names, parents) for c in columns}
    return joined.select(*[source.get(c, F.col(c)).alias(c) for c in df.columns])
