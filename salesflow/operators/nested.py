"""Flattening nested documents into flat columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flat_name(path: str, sep: str = "__") -> str:
    return path.replace(".", sep)


def flatten_columns(paths: Sequence[str], prefix: str = "", sep: str = "__") -> list[Column]:
    """Columns for the given leaf paths, named by the path joined with ``sep``.

    A NULL struct gives NULL in all its leaves. Paths are listed explicitly, because
    schema inference sorts fields by name and loses the document order.
    """
    return [F.col(prefix + p).alias(flat_name(p, sep)) for p in paths]


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Leaf paths of a schema in field order (arrays count as leaves)."""
    out = []
    for f in schema.fields:
        path = prefix + f.name
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append(path)
    return out


def flatten_all(df: DataFrame, sep: str = "__") -> DataFrame:
    """Flatten every struct of ``df`` into ``parent__child`` columns, in schema order."""
    return df.select(*flatten_columns(leaf_paths(df.schema), sep=sep))
