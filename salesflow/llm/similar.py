"""Joins documents whose sets of word shingles are similar, exactly, by Jaccard similarity.

1. Documents with equal sets become one member.
2. A member can only be similar to others if nearly all its shingles occur elsewhere. Shingles
   are counted in packed form, by ranges of their hashes, and other members drop out.
3. With shingles in order from rare to frequent, two similar sets share one among their first
   few, their prefix. Members of equal prefix and size form a group.
4. Groups that share prefix shingles, directly or through others, make a cluster. In each,
   pairs of groups are filtered by size and prefix, and the members of the rest compared.
   Large clusters are compared in tiles of bounded size.
5. Links make components. Within a tile only as many links are kept as connect its members."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import textscan
from salesflow.operators.components import components
from salesflow.llm.tables import broadcast_if_small, kept, limit_batches

#: Shingles counted by one group of rows.
_BUCKET = 2_000_000
#: Members whose shared shingles are summed by one group of rows.
_PART = 50_000
#: Members on either side of a tile.
_TILE = 512


def _shingles(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive texts, the distinct hashes of their runs of `length` words, sorted, and
    the bounds of each text's. Fewer words make one shingle, none make none."""
    for piece in textscan.pieces(column):
        data = textscan.lower_ascii(piece.data)
        words = textscan.words(piece, textscan.NOT_SPACE)
        hashes = textscan.range_hashes(data, words.start, words.end)
        runs = textscan.mixed(textscan.run_hashes(hashes, length))
        sets = []
        for first, end in zip(words.at[:-1].tolist(), words.at[1:].tolist()):
            if end - first >= length:
                sets.append(_distinct(runs[first : end - length + 1]))
            elif end > first:
                sets.append(textscan.mixed(textscan.run_hashes(hashes[first:end], end - first) + np.uint64(end - first)))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def _set_keys(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each set; the first is never 0."""
    sums = np.zeros((2, len(values) + 1), np.uint64)
    np.cumsum(values, out=sums[0, 1:])
    np.cumsum(textscan.mixed(values + np.uint64(1)), out=sums[1, 1:])
    return textscan.mixed(sums[:, at[1:]] - sums[:, at[:-1]]) | np.array([[1], [0]], np.uint64)


def _signatures(length: int):
    @F.arrow_udf("n bigint, a bigint, b bigint")
    def signatures(column: pa.Array) -> pa.Array:
        n, keys = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.uint64)]
        for values, at in _shingles(column, length):
            n.append(np.diff(at))
            keys.append(_set_keys(values, at))
        a, b = np.concatenate(keys, axis=1).view(np.int64)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(n)), pa.array(a), pa.array(b)], ["n", "a", "b"])
    return signatures


_PACKED = "bucket int, shingles binary, owners binary, counts binary"


def _pack(length: int, buckets: int):
    """Sends the shingles of a batch to their buckets as 32 bits of hash each, grouped by owning
    set. A shingle of several sets in the batch goes once, owned by 0, and these sets get their
    credit here; so a shingle in very many documents makes few rows anywhere."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for values, at in _shingles(batch.column(0), length):
                for key, first, end in zip(_set_keys(values, at)[0].tolist(), at[:-1].tolist(), at[1:].tolist()):
                    if end > first:
                        sets[key] = values[first:end]
            if not sets:
                continue
            values = np.concatenate(list(sets.values()))
            owners = np.repeat(np.fromiter(sets, np.uint64, len(sets)), [len(s) for s in sets.values()])
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            same = values[1:] == values[:-1]
            first = np.concatenate(([True], ~same))
            shared = np.concatenate((same, [False])) | ~first
            credited, credits = np.unique(owners[shared], return_counts=True)
            owners = np.where(shared, np.uint64(0), owners)[first]
            values = values[first]
            bucket = ((values >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            order = np.lexsort((owners, bucket))
            values, owners, bucket = values[order].astype(np.uint32), owners[order], bucket[order]
            begins = np.flatnonzero(np.concatenate(
                ([True], (owners[1:] != owners[:-1]) | (bucket[1:] != bucket[:-1]))))
            counts = np.diff(np.append(begins, len(values))).astype(np.uint32)
            some, at = np.unique(bucket, return_index=True)
            ends = np.append(at[1:], len(values))
            run_at, run_end = np.searchsorted(begins, at), np.searchsorted(begins, ends)
            rows = [(int(k), values[a:b].tobytes(), owners[begins[c:d]].tobytes(), counts[c:d].tobytes())
                    for k, a, b, c, d in zip(some, at, ends, run_at, run_end)]
            rows.append((int(some[0]), None, credited.tobytes(), credits.astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                ["bucket", "shingles", "owners", "counts"])
    return pack


def _count(parts: int):
    """How many shingles of each set in a bucket belong to another set as well, packed by parts
    of the sets."""
    def count(table: pa.Table) -> pa.Table:
        values, owners, credits = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint64)], []
        for shingles, owner, counts in zip(*(table.column(c) for c in ("shingles", "owners", "counts"))):
            owner, counts = np.frombuffer(owner.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32)
            if shingles.is_valid:
                values.append(np.frombuffer(shingles.as_py(), np.uint32))
                owners.append(np.repeat(owner, counts))
            else:
                credits.append((owner, counts))
        values, owners = np.concatenate(values), np.concatenate(owners)
        if len(values):
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            at = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
            least, most = np.minimum.reduceat(owners, at), np.maximum.reduceat(owners, at)
            shared = np.repeat((least != most) | (least == 0), np.diff(np.append(at, len(values))))
            credits.append(np.unique(owners[shared & (owners != 0)], return_counts=True))
        owner, counts = _summed(credits)
        textscan.release()
        bounds = np.searchsorted((owner >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        rows = [(k, owner[i:j].tobytes(), counts[i:j].tobytes()) for k, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()),
                                                        (pa.int32(), pa.binary(), pa.binary()))], ["part", "owners", "counts"])
    return count


def _summed(credits: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the counts of each owner, sorted by owner."""
    owner = np.concatenate([o for o, _ in credits] or [np.zeros(0, np.uint64)])
    counts = np.concatenate([c for _, c in credits] or [np.zeros(0, np.uint32)])
    owner, which = np.unique(owner, return_inverse=True)
    return owner, np.bincount(which, counts, len(owner)).astype(np.uint32)


def _total(table: pa.Table) -> pa.Table:
    owner, counts = _summed([(np.frombuffer(o.as_py(), np.uint64), np.frombuffer(c.as_py(), np.uint32))
                             for o, c in zip(table.column("owners"), table.column("counts"))])
    return pa.table({"a": owner.view(np.int64), "shared": counts.astype(np.int64)})


def _sets(length: int):
    @F.arrow_udf("array<bigint>")
    def sets(column: pa.Array) -> pa.Array:
        parts = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values.view(np.int64)))
                 for values, at in _shingles(column, length)]
        return pa.chunked_array(parts, pa.list_(pa.int64())).combine_chunks()
    return sets


def _overlaps(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each row's set with each column's."""
    sizes = np.zeros((len(rows), len(columns)), np.float32)
    where = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (rows, columns)]
    flat = [np.concatenate(s) if s else np.zeros(0, np.int64) for s in (rows, columns)]
    common = np.intersect1d(*flat)
    found = [np.searchsorted(common, f) for f in flat]
    hit = [(k < len(common)) & (common[np.minimum(k, len(common) - 1)] == f) if len(common) else np.zeros(len(f), bool)
           for k, f in zip(found, flat)]
    (i, a), (j, b) = [(w[h], k[h]) for w, k, h in zip(where, found, hit)]
    for first in range(0, len(common), 4096):
        left, right = np.zeros((len(rows), 4096), np.float32), np.zeros((len(columns), 4096), np.float32)
        now = (a >= first) & (a < first + 4096)
        left[i[now], a[now] - first] = 1
        now = (b >= first) & (b < first + 4096)
        right[j[now], b[now] - first] = 1
        sizes += left @ right.T
    return sizes


def _forest(pairs: np.ndarray, n: int) -> list[int]:
    """Positions of the pairs that connect what all pairs connect."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    used = []
    for k, (i, j) in enumerate(pairs.tolist()):
        a, b = find(i), find(j)
        if a != b:
            root[b] = a
            used.append(k)
    return used


def _compare(similarity: Fraction):
    up, down = similarity.numerator, similarity.denominator

    def compare(table: pa.Table) -> pa.Table:
        """Links between the members of a tile: among one block's, or between two blocks'."""
        cut = [table.column(c).to_numpy() for c in ("member", "n", "group", "block")]
        order = np.argsort(cut[0])
        member, n, group, block = (c[order] for c in cut)
        lists = {}
        for name in ("shingles", "prefix"):
            column = table.column(name).combine_chunks()
            values, at = column.values.to_numpy(), column.offsets.to_numpy()
            lists[name] = [values[at[k] : at[k + 1]] for k in order]
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
        sides = []
        for side in (rows, columns):
            _, one, which = np.unique(group[side], return_index=True, return_inverse=True)
            sides.append((side[one], which))
        (g, of_row), (h, of_column) = sides
        near = _overlaps([lists["prefix"][k] for k in g], [lists["prefix"][k] for k in h]) > 0
        near |= group[g][:, None] == group[h][None, :]
        near &= down * np.minimum(n[g][:, None], n[h][None, :]) >= up * np.maximum(n[g][:, None], n[h][None, :])
        pairs = near[np.ix_(of_row, of_column)]
        if low == high:
            pairs = np.triu(pairs, 1)
        rows_used, columns_used = pairs.any(axis=1), pairs.any(axis=0)
        rows, columns, pairs = rows[rows_used], columns[columns_used], pairs[np.ix_(rows_used, columns_used)]
        shared = _overlaps([lists["shingles"][k] for k in rows], [lists["shingles"][k] for k in columns]).astype(np.int64)
        linked = pairs & (down * shared >= up * (n[rows][:, None] + n[columns][None, :] - shared))
        i, j = np.nonzero(linked)
        links = np.stack((rows[i], columns[j]), axis=1)
        links = links[_forest(links, len(member))]
        if len(member) > _TILE // 2:
            textscan.release()
        return pa.table({"one": member[links[:, 0]], "other": member[links[:, 1]]})
    return compare


def link_similar(docs: DataFrame, similarity: Fraction = Fraction(4, 5), length: int = 5, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """For each document `key`, `n_shingles` (size of its set) and `component_id`, the least key
    that it reaches over links of at least this Jaccard similarity, itself included.

    Words are what stands between ASCII white space, with A-Z as a-z. A text of fewer than
    `length` words is one shingle. NULL and empty texts have no shingles and no links. Keys are
    integers; a repeated key gives a row each time, with the links of all its texts, and a document
    without a key has the component of documents with an equal set, or NULL. Other columns are not returned."""
    limit_batches(docs.sparkSession)
    up, down = similarity.numerator, similarity.denominator
    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    signed = kept(docs.select("_key", F.xxhash64("_text").alias("_version"), _signatures(length)("_text").alias("s"))
                  .select("_key", "_version", "s.*"), "signatures")
    total = signed.agg(F.sum("n")).first()[0] or 0
    buckets, parts = int(total // _BUCKET) + 1, signed.count() // _PART + 1
    members = signed.where("n > 0").groupBy("a", "b", "n").agg(
        F.min(F.when(F.col("_key").isNotNull(), F.struct("_key", "_version"))).alias("m"))
    members = members.where("m is not null").select("a", "b", "n", "m.*")
    shared = (docs.select("_text").mapInArrow(_pack(length, buckets), _PACKED).groupBy("bucket")
              .applyInArrow(_count(parts), "part int, owners binary, counts binary").groupBy("part")
              .applyInArrow(_total, "a bigint, shared bigint"))
    some = kept(members.join(shared, "a").where(F.col("shared") * down >= F.col("n") * up)
                .select("_key", "_version", "n"), "members")
    texts = docs.withColumn("_version", F.xxhash64("_text")).join(broadcast_if_small(some), ["_key", "_version"]).dropDuplicates(["_key", "_version"])
    sets = kept(texts.select(F.col("_key").alias("member"), F.col("_version").alias("version"), "n", _sets(length)("_text").alias("shingles")), "shingles")
    links = _links(sets, similarity)
    found = kept(components(links, "one", "other"), "components")
    least = members.join(found, members["_key"] == found["node"], "left").select(
        "a", "b", "n", F.coalesce("component", "_key").alias("component_id"))
    return signed.join(least, ["a", "b", "n"], "left").select(
        F.col("_key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_key").alias("component_id"))


def _links(sets: DataFrame, similarity: Fraction) -> DataFrame:
    each = sets.select("member", "version", "n", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    up, down = similarity.numerator, similarity.denominator
    # A similar set may lack n - ceil(n * similarity) of the shingles, so it has one of these.
    length = F.col("n") - F.floor((F.col("n") * up + (down - 1)) / down) + 1
    ranked = (each.join(common, "shingle", "left").groupBy("member", "version", "n")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(1)).alias("df"), "shingle"))).alias("s")))
    prefixes = (ranked.select("member", "version", "n", F.filter(F.slice("s", F.lit(1), length.cast("int")), lambda x: x["df"] > 1)["shingle"].alias("prefix"))
                .where(F.size("prefix") > 0))
    prefixes = kept(prefixes.withColumn("group", F.xxhash64("n", "prefix")), "prefixes")
    meet = prefixes.groupBy("group").agg(F.first("prefix").alias("prefix")).select("group", F.explode("prefix").alias("shingle"))
    least = meet.groupBy("shingle").agg(F.min("group").alias("least"))
    clusters = components(meet.join(least, "shingle").select("group", "least"), "group", "least")
    placed = prefixes.join(clusters, prefixes["group"] == clusters["node"], "left").select(
        "member", "version", "n", "group", "prefix", F.coalesce("component", "group").alias("cluster"))
    sizes = placed.groupBy("cluster").agg(F.count("*").alias("size")).where("size > 1")
    placed = placed.join(sizes, "cluster").withColumn("blocks", F.ceil(F.col("size") / _TILE).cast("int"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
    tiles = (placed.join(sets.select("member", "version", "shingles"), ["member", "version"])
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
             .drop("version", "with", "blocks", "size"))
    return tiles.groupBy("cluster", "low", "high").applyInArrow(_compare(similarity), "one bigint, other bigint")
