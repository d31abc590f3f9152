"""Personal data against plain patterns, and identifiers that only their contexts give away. All of it is made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from rentwise.llm import private_data

PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def expected(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def found(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("known", F.lit("clashes"))
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.private] for r in private_data.find_private_data(documents).collect()}
    return [rows[i] for i in range(len(texts))]


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "x@y.com_z@w.org", "@", ".", "-", "+", " ", "é", "😀", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-2345", "10.0.0.1", "256.1.1.1", "001.2.3.4.5", "7", "12", "%", "a", "(", ")", "\n", "+49 30 1234567"]
    texts = [None, "", "a@b", "1" * 5000, "a" * 5000, "a@" + "b." * 5000 + "c", "+1" + " " * 3000]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    for text, spans in zip(texts, found(spark, texts), strict=True):
        assert [s for s in spans if s[0] != private_data.CONTEXT] == expected(text), text


def test_contexts_give_unknown_forms(spark):
    """A number after a word that introduces card numbers is one, although its check digit is wrong."""
    cards = [f"41111111111{i:05}" for i in range(200)]
    known = [f"my account {card} is here" for card in cards if luhn(card)]
    odd = next(card for card in cards if not luhn(card))
    texts = [*known, f"my account {odd} is here", f"only {odd[:-1]} things"]
    spans = found(spark, texts)
    assert spans[len(known)] == [(private_data.CONTEXT, 11, 27)]
    assert spans[-1] == [] and all(s == [("card", 11, 27)] for s in spans[: len(known)])


def test_contexts_give_unknown_forms_in_groups(spark):
    """A number written in groups is one identifier, with the word before all of them as its context."""
    cards = [f"4111 1111 111{i // 10000} {i % 10000:04}" for i in range(200)]
    known = [f"my account {card} is here" for card in cards if luhn(card.replace(" ", ""))]
    known += [f"my phone +1 (487) 555-{i} is here" for i in range(7200, 7220)]
    odd = next(card for card in cards if not luhn(card.replace(" ", "")))
    texts = [*known, f"my account {odd} is here", "my phone (487) 555-7209 is here", f"only {odd} things", "my phone 10 of 12"]
    spans = found(spark, texts)
    assert spans[-4:] == [[(private_data.CONTEXT, 11, 30)], [(private_data.CONTEXT, 9, 23)], [], []]
    assert all(len(s) == 1 and s[0][0] != private_data.CONTEXT for s in spans[: len(known)])


def test_empty_table(spark):
    assert private_data.find_private_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_text_with_very_many_matches(spark):
    """Work grows with the number of matches, not with its square."""
    texts = [" ".join(f"10.0.{i % 256}.{i % 251} n{i}" for i in range(50_000)), "call 10.0.0.1"]
    began = time.monotonic()
    assert [len(spans) for spans in found(spark, texts)] == [50_000, 1]
    assert time.monotonic() - began < 60
