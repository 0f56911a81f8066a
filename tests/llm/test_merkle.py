"""The tree of hashes against a plain one, with runs and blocks small enough for several stages."""

import hashlib

import pytest
from pyspark.sql import functions as F

from salesflow.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, run):
    """The proof of each node, and the root."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, of_parent = [], []
        for at in range(0, len(nodes), run):
            part = nodes[at : at + run]
            for k in range(len(part)):
                for i in under[at + k]:
                    proofs[i].append(("".join(part[:k]), "".join(part[k + 1 :])))
            parents.append(digest("".join(part)))
            of_parent.append(sum(under[at : at + run], []))
        nodes, under = parents, of_parent
    return proofs, nodes[0]


ROWS = [(i * 7 % 500, f"s{i % 9 if i % 3 else 0}", digest(str(i))) for i in range(500)]
ROWS += [(None, None, digest("x")), (3, None, digest("y")), (3, None, digest("y")), (5, "", digest("z")), (6, "É", digest("q"))]


@pytest.mark.parametrize("run, depth", [(2, 2), (3, 1), (16, 3)])
def test_proofs(spark, run, depth):
    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[name] = plain_tree([r[2] for r in groups[name]], run)
    above, root = plain_tree([trees[name][1] for name in names], run)
    wanted = [(*row, trees[name][1], root, proof + above[k])
              for k, name in enumerate(names) for row, proof in zip(groups[name], trees[name][0])]
    rows = spark.createDataFrame([(*r, "clash") for r in ROWS], "key int, g string, leaf string, root string")
    proven = merkle.prove(rows, "key", "g", run=run, depth=depth)
    got = [(r.key, r.g, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in proven.collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert proven.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert proven.where(merkle.folded(F.lit(digest("other")), F.col("proof")) == F.col("root")).count() == 0


def test_leaves_and_odd_tables(spark):
    one = spark.createDataFrame([(1, None, "é:")], "a int, b string, c string")
    leaf = merkle.leaf_hash(F.col("a"), F.col("b"), F.col("c"))
    assert one.select(leaf.alias("h")).first().h == digest("1:1-3:é:")
    alone = merkle.prove(one.select("a", "b", leaf.alias("leaf")), "a", "b").first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
    assert merkle.prove(one.select("a", "b", leaf.alias("leaf")).limit(0), "a", "b").count() == 0
