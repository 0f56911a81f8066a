"""Operators on small tables made up for the tests, with NULL, empty, repeated and odd rows."""

import datetime as dt
import glob
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesflow.llm import (bpe, decontamination, line_dedup, preferences, quality, revisits, sharding,
                           similar, token_files, url_rules)

WORDS = [f"w{i}" for i in range(60)]
LONG = " ".join(WORDS)
DOCS = [(1, LONG), (2, LONG), (3, " ".join(WORDS[:59] + ["Other"])), (4, None), (5, ""), (6, "two words"), (7, "TWO words"),
        (8, " ".join(WORDS[::-1])), (None, "no key"), (9, "x" * 300_000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "a", 1) for k, t in DOCS], "doc_id bigint, text string, tokens string, n_removed int")


def test_quality(spark, docs):
    got = {r.doc_id: r.quality for r in quality.assess(docs).collect()}
    assert got[1].kept and got[1].n_words == 60 and not got[4].kept and got[5].n_words == 0
    repeated = spark.createDataFrame([("a b c d e f g h\n" * 4,)], "text string")
    q = quality.assess(repeated).first().quality
    assert (q.n_words, q.n_dup_lines, q.n_repeat_words, q.base_failed) == (32, 3, 32, True)
    assert quality.assess(docs.limit(0)).count() == 0


def test_similar(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(docs, Fraction(85, 100), 4).collect()}
    assert got[1] == got[2] == got[3] == (57, 1) and got[6] == got[7] == (1, 6)
    assert got[4] == (0, 4) and got[5] == (0, 5) and got[8] == (57, 8) and got[9] == (1, 9)
    assert similar.link_similar(docs.limit(0)).count() == 0


def test_passages(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:17]).upper()), (2, "Two words!"), (3, None), (None, " ".join(WORDS[30:41]))], "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert got[1] == (60, 12 + 11, ["1"]) and got[6] == got[7] == (2, 2, ["2"]) and got[8] == (60, 0, []) and got[4] == (0, 0, [])
    assert decontamination.find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n b\nc\n\nd\ny"), (3, None), (4, ""), (5, "q\nq\nq\nq")]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {1: "a\nb\nc\nd", 2: "x\ny", 3: None, 4: "", 5: "q\nq\nq"}


def test_first_occurrence_stays(spark):
    rows = [(1, "row " + "0 1 " * 60 + "end", "kept"), (2, "a\nb\na\nb\na\nend", None)]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string, _key string"))
    assert {r.doc_id: (r.text, r._key) for r in out.collect()} == {1: ("row " + "0 1 " * 25 + "end", "kept"), 2: ("a\nb\na\nend", None)}


def test_passages_within_lines(spark):
    rows = [(1, f"before {LONG} after"), (2, f"other\nstart {LONG} end"), (3, "one line"), (4, "one line"), (5, "a b " * 40),
            (6, " ".join(["new", *WORDS[:49]])), (7, "two\nlines"), (8, "two\n\nlines ")]
    out = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: (r.text, r.n_removed) for r in out.collect()} == {
        1: (rows[0][1], 0), 2: ("other\nstart end", 1), 3: ("one line", 0), 4: ("", 1), 5: (" ".join("ab"[k % 2] for k in range(50)), 1), 6: (rows[5][1], 0),
        7: ("two\nlines", 0), 8: ("", 3)}


def test_bpe_round_trip(docs):
    content = bpe.read_tokenizer()
    library = Tokenizer.from_str(content)
    encoded = bpe.encode(docs, content).drop("text")
    texts = dict(DOCS)
    for r in bpe.decode(encoded, content).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids and r.text == text


def test_token_files(spark, docs, scratch):
    content = bpe.read_tokenizer()
    token_files.write(docs, f"{scratch}/tokens", content)
    rows = sorted(token_files.read(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.key for r in rows] == [None, *range(1, 10)] and rows[5].tokens == [0]
    assert [r.start for r in rows[1:]] == np.cumsum([r.n_tokens for r in rows])[:-1].tolist()
    library, texts = Tokenizer.from_str(content), dict(DOCS)
    for r in rows:
        assert r.tokens == [*library.encode(texts[r.key] or "", add_special_tokens=False).ids, 0] and r.n_tokens == len(r.tokens)
    for path in glob.glob(f"{scratch}/tokens/*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert "RLE_DICTIONARY" in columns["tokens"].encodings and "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    token_files.write(docs.limit(0), f"{scratch}/none", content)
    assert token_files.read(spark, f"{scratch}/none").count() == 0


def test_shards_are_even_and_move_little(spark):
    rows = spark.range(5003).withColumnRenamed("id", "doc_id")
    by = [{r.doc_id: r.shard for r in sharding.assign(rows, n, "doc_id").collect()} for n in (8, 9)]
    sizes = np.bincount(list(by[0].values()))
    assert len(by[0]) == 5003 and sizes.max() - sizes.min() <= 1
    assert sum(by[0][k] != by[1][k] for k in by[0]) < 5003 / 3
    assert sharding.assign(rows.limit(0), 8, "doc_id").count() == 0


def test_preferences(spark):
    ask, good, bad = ("user", "Hi<|im_end|>"), ("assistant", "Hello"), ("assistant", None)
    kind = "array<struct<role: string, text: string>>"
    rows = spark.createDataFrame([([ask, good], [ask, bad]), ([ask, good], [ask, good]), (None, [ask])], f"chosen {kind}, rejected {kind}")
    one, same, empty = preferences.format_pairs(rows).collect()
    assert one.prompt == "<|im_start|>user\nHi<| im_end |><|im_end|>\n" and one.n_common == 1 and one.usable
    assert [(s.text, s.learnt) for s in one.chosen] == [("<|im_start|>assistant\n", False), ("Hello<|im_end|>\n", True)]
    assert not same.usable and same.n_common == 2 and not empty.usable


def test_url_rules(spark):
    pages = spark.createDataFrame([("http://bad.com/x",), ("http://alias.org/x",), ("http://good.com/",), ("no address",), (None,)], "url string")
    links = spark.createDataFrame([("http://alias.org/x", "http://bad.com/x")], "source string, target string")
    got = {r.url: (r.verdict, r.inherited) for r in url_rules.judge(pages, links, [("block", "bad.com", "/")]).collect()}
    assert got == {"http://bad.com/x": ("block", False), "http://alias.org/x": ("block", True), "http://good.com/": ("allow", False),
                   "no address": ("allow", False), None: ("allow", False)}


def test_declared_aliases(spark):
    page = "http://a.org/x/y.html?q"
    hrefs = {"/b/": "http://a.org/b/", "//c.org/d": "http://c.org/d", "z": "http://a.org/x/z", "../e/./f?g=../h": "http://a.org/e/f?g=../h",
             "..": "http://a.org/", "?r": "http://a.org/x/y.html?r", "https://www.k.org/l/": "https://www.k.org/l/", "/m?u=http://n.org": "http://a.org/m?u=http://n.org",
             "#top": None, "mailto:o@a.org": None, "": None}
    rows = spark.createDataFrame([(href,) for href in hrefs], "href string").withColumn("url", F.lit(page))
    assert {r.href: r.to for r in rows.select("href", url_rules.resolved(F.col("href"), F.col("url")).alias("to")).collect()} == hrefs
    pages = spark.createDataFrame([(page, '<link rel="canonical" href="/b/">'), ("http://p.org/", '<meta http-equiv="refresh" content="0; url=//www.k.org/l/">'),
                                   ("no address", '<link rel="canonical" href="/b/">'), ("https://q.org", None), (None, "")], "url string, html string")
    assert {tuple(r) for r in url_rules.aliases(pages).collect()} == {
        (page, "http://a.org/b/", True), (page, "https://a.org/x/y?q", False), ("http://a.org/b/", "https://a.org/b", False),
        ("http://p.org/", "http://www.k.org/l/", True), ("http://p.org/", "https://p.org", False),
        ("http://www.k.org/l/", "https://k.org/l", False)}


def test_sites_with_short_names_stay_apart(spark):
    same = {"http://www.com/a": "https://www.com/a", "http://m.com/a": "https://m.com/a", "http://www.co.uk/a/": "https://www.co.uk/a",
            "http://m.a.co.uk": "https://a.co.uk", "http://www.a.org/?ref=b&utm_source=x": "https://a.org?ref=b", "no address": None, None: None}
    rows = spark.createDataFrame([(u,) for u in same], "url string")
    assert {r.url: r.c for r in rows.select("url", url_rules.canonical(F.col("url")).alias("c")).collect()} == same


def test_revisits(spark):
    def row(k, url, day, status, tag):
        return k, url, dt.datetime(2025, 1, day), status, [("ETag", tag), ("Content-Length", str(k))]
    log = [row(1, "http://a.org/", 1, 200, "x"), row(2, "https://a.org", 2, 304, "W/x"), row(3, "http://a.org", 3, 200, "y"),
           row(4, "http://a.org", 4, 304, "x"), row(7, "http://m.a.org/", 4, 200, "m"), row(8, "http://a.org", 5, 304, "y"), row(5, "http://b.org", 4, 304, "x"), row(6, None, 4, 304, "x")]
    got = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(
        log, f"record_id int, url string, captured_at timestamp, status int, headers {revisits.HEADERS}")).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("full", 3), 4: ("changed", None), 7: ("full", 7), 8: ("resolved", 3), 5: ("missing", None), 6: ("missing", None)}
    assert dict(map(tuple, got[2].headers)) == {"Content-Length": "1", "ETag": "W/x"}


def test_bpe_worker_that_remembers_little_takes_little_memory():
    content = bpe.read_tokenizer()
    texts = pa.array([" ".join(f"w{k * 7919 % 100_003}x{i}" for k in range(2000)) for i in range(20)])  # words made up for the test
    found = []
    for remembered in (1 << 12, 1 << 18):
        vocabulary, encoder = bpe._worker_tools(content, remembered)
        found.append(bpe.packed(encoder.batches(texts)))
        held = sum(part.nbytes for part in (encoder._keys, encoder._first, encoder._count, encoder._ids))
        assert held <= 64 * remembered + (1 << 20) and len(vocabulary._fits) <= remembered // 4
    assert found[0].equals(found[1])
