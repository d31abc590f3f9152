"""Benchmark overlaps against a brute-force search of every passage."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rentwise.llm import decontaminate as dc


def cut(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        own = cut(item)
        n = min(len(own), 13)
        for i in range(len(own) - n + 1) if own else ():
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Ab", "ab", "é1", "É1", "x", "y", "İz", "ſ", "K", "k", "the", "of", "9"]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "!"]) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([30, 13, 14, 20, 12, 7, 2, 0])] + [(8, None), (3, "Only here, only once"), (10, "é1 É1 x")]
    texts = [None, "", "...", "x", "the", "!x y!"]
    for _ in range(60):
        parts = [prose(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(words) + 1)
            parts += [" ".join(words[start : start + rng.randrange(5, 25)]), prose(rng.randrange(60))]
        texts.append(" ".join(parts))
    texts += [items[0][1].upper(), prose(3000) + " " + items[0][1], texts[-1]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clashes"))
    got = dc.find_overlaps(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == {i: expected(text, items) for i, text in enumerate(texts)}


def test_long_items_only(spark):
    words = [f"w{i}" for i in range(200)]
    items = [("a", " ".join(words[:40])), ("b", " ".join(words[30:60]))]
    texts = [" ".join(words[i : i + n]) for i in range(0, 60, 7) for n in (12, 13, 14, 60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dc.find_overlaps(documents, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == {i: expected(text, items) for i, text in enumerate(texts)}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.contaminated) for r in dc.find_overlaps(documents, nothing).collect()) == [(0, 0, 0, False), (1, 3, 0, False), (1, 3, 0, False)]
    assert dc.find_overlaps(documents.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0


def test_contaminated_documents_go(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (2, "d e f"), (None, "g")], "doc_id long, text string")
    kept = dc.drop_contaminated(documents, spark.createDataFrame([(1, "b c")], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "g"), (2, "d e f"), (2, "d e f")]
