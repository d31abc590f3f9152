"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rentwise.llm import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(rows):
    """Least doc_id of each row's component, by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[root(i)] = min(doc_id, ids.get(root(i), doc_id))
    return sorted(((doc_id, len(sets[i]), ids.get(root(i))) for i, (doc_id, _) in enumerate(rows)), key=str)


def check(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clashes"))
    got = near_copies.find_near_copies(documents).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: f"Wörd{rng.randrange(5000)}"
    texts = [None, "", " \n", "one two", "One\ttwo", "one two three", "a b c", "x " * 50, "x " * 5000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 60, 200]))]
        texts += [edited(rng, base, rng.randrange(6)) for _ in range(rng.randrange(1, 9))]
    # A chain: neighbours are similar, its ends aren't.
    long = [word() for _ in range(400)]
    texts += [" ".join(long[i : i + 200]) for i in range(0, 160, 16)]
    rows = [(1000 - i, text) for i, text in enumerate(texts)]
    check(spark, rows + rows[10:14] + [(5, texts[20]), (5, "other words for this id"), (None, texts[12])])


def test_long_lists_lose_no_link(spark):
    """A common text with many edits each: all share postings, only some are similar to each other."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    check(spark, [(i, edited(rng, base, rng.randrange(2, 7))) for i in range(150)])


def test_empty_table(spark):
    assert near_copies.find_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_copy_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (7, "other", "c"), (7, "another", "d"), (8, None, "e"), (9, " ", "f"), (None, text, "g")]
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, text_key string"))
    assert kept.columns == ["doc_id", "text", "text_key"]
    assert sorted(r.text_key for r in kept.collect()) == ["b", "c", "d", "e", "f"]
