"""Operators against plain Python over random small corpora, made up for the tests, with copies,
near copies, shared passages and lines, odd white space, and NULL, empty and repeated rows."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesflow.llm import bpe, decontamination, line_dedup, quality, similar, url_rules

SPACE = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(seed, n=120):
    """(doc_id, text) with several keys for one text, and one key for several texts."""
    rng = random.Random(seed)
    vocabulary = [f"{c}{i}" for i in range(40) for c in ("a", "É", "日", "x-", "<")] + ["\u00a0", "\u2003b", "A#", "0"]
    lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(30)]
    texts = [None, "", " \n\t", "one", "ONE\r\n"]
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.4 and len(texts) > 8:
            words = (rng.choice(texts[5:])).split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(rng.choice(" \t").join(words))
        else:
            texts.append("\n".join(rng.choice(lines) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=8))
                                   for _ in range(rng.randint(1, 14))))
    rng.shuffle(texts)
    rows = [(i * 7 % 1009, text) for i, text in enumerate(texts)]
    return rows + [rows[9], (rows[10][0], rows[11][1]), (None, rows[12][1]), (None, "only here, without a key")]


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return corpus(request.param)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)


def in_repeats(words, k):
    """Which words lie in runs of k that occur twice or more, and in those after the first."""
    runs = [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]
    seen, twice, later = set(), set(), set()
    for i, run in enumerate(runs):
        if runs.count(run) > 1:
            twice.update(range(i, i + k))
        if run in seen:
            later.update(range(i, i + k))
        seen.add(run)
    return twice, later


def test_repetition(docs):
    for r in quality.assess(docs).collect():
        words, q = re.findall(SPACE, r.text or ""), r.quality
        lines = [line for line in (r.text or "").split("\n") if re.search(SPACE, line)]
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert q.n_dup_lines == len(lines) - len(set(lines))
        assert q.n_repeat_words == len(in_repeats(words, 5)[0])
        for k in (5, 7, 10):
            assert q[f"run_chars_{k}"] == sum(len(words[i]) for i in in_repeats(words, k)[1])
        assert q.base_failed == (len(words) < 10 or 100 * q.n_repeat_words > 20 * len(words))


def shingles(text, k):
    words = re.findall(SPACE, lower(text))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


@pytest.mark.parametrize("k, similarity", [(4, Fraction(85, 100)), (5, Fraction(4, 5)), (2, Fraction(1, 2))])
def test_similar(docs, rows, k, similarity):
    sets = [(key, shingles(text, k)) for key, text in rows]
    root = {key: key for key, _ in rows if key is not None}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if None not in (a, b) and s and t and len(s & t) >= similarity * len(s | t):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    by_set = {frozenset(s): find(key) for key, s in sets if key is not None and s}
    wanted = [(key, len(s), by_set.get(frozenset(s)) if key is None else find(key)) for key, s in sets]
    got = [tuple(r) for r in similar.link_similar(docs, similarity, k).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_benchmark_passages(spark, docs, rows):
    split = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    rng = random.Random(5)
    texts = [text for _, text in rows if text and len(text.split()) > 30]
    items = [(i, " ".join(rng.choice(texts).split()[rng.randint(0, 9):][: rng.randint(6, 25)])) for i in range(20)]
    items += [(20, None), (21, "..."), (22, "one"), (3, items[4][1]), (23, items[5][1].upper())]
    windows = {}
    for item, text in items:
        words = re.findall(split, lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    wanted = []
    for key, text in rows:
        words, hit, found = re.findall(split, lower(text)), set(), set()
        for k in {len(w) for w in windows}:
            for i in range(len(words) - k + 1):
                if (run := tuple(words[i : i + k])) in windows:
                    hit.update(range(i, i + k))
                    found |= windows[run]
        wanted.append((key, len(words), len(hit), sorted(found)))
    out = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("span", [50, 9])
def test_repeated_passages(spark, rows, span):
    rng = random.Random(span)
    rows = rows + [(2000 + i, f"start{i} " + " ".join(f"p{i % 7}-{k}" for k in range(1, i % 6 + 1)) * 3 + (" " + " ".join(
        f"q{i}-{k}" for k in range(i + 1))) * 9 + f" end{i}") for i in range(40)]  # few words over and over
    rows += [(3000 + i, "\n".join(rng.choice("xyz") * (i % 3 + 1) for _ in range(20))) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    seen, wanted = {}, {}
    for key, text in sorted({r for r in rows if r[1]}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r\f\v")]
        gone = set()
        for at in range(max(1, len(filled) - 2) if filled else 0):
            in_window = filled[at : at + 3]
            window = tuple(lines[i].strip(" \t\r\f\v") for i in in_window)
            if window in seen:
                where, end = seen[window]
                gone.update(range(max(in_window[0], end) if where == (key, text) else in_window[0], in_window[-1] + 1))
            else:
                seen[window] = (key, text), in_window[-1] + 1
        words = [(i, word) for i, line in enumerate(lines) for word in re.findall(SPACE + r"[\x20\x09-\x0D]*", line)]
        lost = set()
        for at in range(len(words) - span + 1):
            run = (span, *(word.strip(" \t\r\f\v") for _, word in words[at : at + span]))
            if run in seen:
                where, end = seen[run]
                lost.update(range(max(at, end) if where == (key, text) else at, at + span))
            else:
                seen[run] = (key, text), at + span
        shortened = {words[at][0] for at in lost}
        for i in shortened:
            lines[i] = "".join(word for at, (j, word) in enumerate(words) if i == j and at not in lost).rstrip(" \t\r\f\v")
        gone |= {i for i in shortened if not lines[i]}
        for at in lost:
            if at + 1 in lost:
                gone.update(range(words[at][0] + 1, words[at + 1][0]))
        wanted[key, text] = "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone | shortened)
    unsure = {key for key, _ in wanted if sum(k == key for k, _ in wanted) > 1}  # texts of one key have no order
    out = line_dedup.remove_repeated_passages(docs.selectExpr("*", "text as before"), span=span).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.doc_id not in unsure:
            assert (r.text, r.n_removed) == wanted.get((r.doc_id, r.before), (r.before, 0))


def test_bpe(spark, docs):
    content = bpe.read_tokenizer()
    library = Tokenizer.from_str(content)
    odd = ["<|endoftext|>" * 3000 + " a", "it's  \n\n  we'll 123 <|endoftext|", "a" * 5000 + " " * 5000, "\u0301é\U0001F600\x00"]
    more = docs.unionByName(spark.createDataFrame([(None, text) for text in odd], docs.schema))
    encoded = bpe.encode(more.withColumnRenamed("text", "before"), content, "before")
    for r in bpe.decode(encoded, content).collect():
        ids = library.encode(r.before or "", add_special_tokens=False).ids
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_url_parts_and_rules(spark):
    urls = ["HTTP://WWW.Example.COM/de/x", "http://example.com/De/", "http://aexample.com/de/", "x://a.example.net/en/?q://b.net/",
            "http://net/", "http://b.net", "http://b.net?x", "http://a.org/fr/#/y", "//a.net/", "http://a\n.net/\n/", "", None]
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    for r in url_rules.judge(pages, pages.selectExpr("url source", "url target"), rules).collect():
        after = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (lower(after[1]), after[2]) if after else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path) == (host, path)
        assert (r["rule"], r.verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_verdicts_spread_over_aliases(spark):
    rng = random.Random(8)
    hosts = ["a.com", "b.net", "c.org", "d.com", "e.com", "f.com"]
    urls = [f"http://{h}/{k}" for h in hosts for k in range(25)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(70)] + [(None, urls[0]), (urls[1], None), (urls[2], urls[2])]
    rules = [("block", "b.net", "/"), ("allow", "c.org", "/1"), ("block", "c.org", "/")]
    near = {u: {u} for u in urls}
    for a, b in links:
        if a and b and near[a] is not near[b]:
            near[a] |= near[b]
            for u in near[a]:
                near[u] = near[a]

    def own(url):
        return False if "b.net" in url else "/1" in url[12:] if "c.org" in url else None

    pages = spark.createDataFrame([(u,) for u in urls + urls[:5]], "url string")
    got = url_rules.judge(pages, spark.createDataFrame(links, "source string, target string"), rules).collect()
    assert len(got) == len(urls) + 5
    for r in got:
        group = {own(u) for u in near[r.url]} - {None}
        allowed = own(r.url) if own(r.url) is not None else not group or True in group
        assert (r.verdict == "allow", r.inherited) == (allowed, own(r.url) is None and bool(group))
