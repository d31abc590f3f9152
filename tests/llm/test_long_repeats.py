"""Removed bytes against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.llm import long_repeats as lr


def expected(texts):
    data = [(text or "").encode() for text in texts]
    counts = Counter(text[i : i + 400] for text in data for i in range(len(text) - 399))
    out = []
    for text in data:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        out.append((len(text), int(gone.sum()), bytes(np.frombuffer(text, dtype=np.uint8)[~gone])))
    return out


def sample():
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choice("aé bcd") for _ in range(n))
    base, other = prose(3000), prose(900)
    texts = [None, "", "short", base, base[500:1500], other, other, "x" * 1500, "x" * 399, "ab" * 300, prose(2000)]
    for i in range(25):
        a, n = rng.randrange(2500), rng.choice([330, 345, 400, 700])
        texts.append(prose(rng.randrange(300)) + base[a : a + n] + prose(rng.randrange(300)))
        edited = list(base)
        edited[rng.randrange(3000)] = "#"
        texts.append("".join(edited)[i * 20 :])
    return texts + ["q" + other[100:600] + "q" + other[100:600]]


@pytest.mark.parametrize("most", [lr.MOST_SEGMENTS, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, most):
    """Also where most anchors have too many segments for an index."""
    monkeypatch.setattr(lr, "MOST_SEGMENTS", most)
    texts = sample()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text_key", F.lit("clashes"))
    got = {r.doc_id: r for r in lr.remove_repeats(documents).collect()}
    assert [(got[i].n_bytes, sum(run.end - run.start for run in got[i].removed), bytes(got[i].kept)) for i in range(len(texts))] == expected(texts)


def test_index_equals_all_substrings():
    rng = np.random.default_rng(1)
    for _ in range(50):
        codes = np.append(rng.integers(3, size=60), 9)
        text = codes.tolist()
        counts = Counter(tuple(text[i : i + 4]) for i in range(len(text) - 3))
        got = lr.RunLengthIndex(codes).repeated(4)
        assert got.tolist() == [counts[tuple(text[i : i + 4])] > 1 for i in range(len(text))]


def test_long_matches_are_measured_in_few_steps():
    rng = np.random.default_rng(2)
    passage = rng.integers(256, size=5000)
    codes = np.concatenate([passage, [256], passage, [257]])
    assert len(lr.suffix_order(codes)[1]) <= 9
    index = lr.RunLengthIndex(codes)
    for head, other, length in zip(index.heads, index.others, index.lengths, strict=True):
        assert (codes[head : head + length] == codes[other : other + length]).all()
        assert codes[head + length] != codes[other + length]
    assert index.lengths.max() == 5000


def test_empty_table(spark):
    assert lr.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
