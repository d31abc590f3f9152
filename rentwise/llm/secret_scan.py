"""Secrets in texts: known forms by pattern, unknown ones by character statistics.

Two Markov models hold how likely a character follows the one before it, in
random strings and in ordinary identifiers. A long token is a secret if, for
each of its characters, the random model explains it clearly better.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.frames import with_text_columns

ASSIGNED = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds found by pattern, in the order in which spans that start together are listed.
PATTERN_KINDS = ["assign", "access", "hex"]
RANDOM = "random"
#: Tokens that the models judge: so many of these characters in a row.
TOKEN_CHARS, TOKEN_LENGTH = "A-Za-z0-9_+/=-", 20
#: Least mean log-likelihood ratio for each character of a secret.
LEAST_RATIO = 0.8
#: Bounds of the labelled samples: documents read and strings of each label.
SAMPLE_DOCUMENTS, SAMPLE_STRINGS = 2000, 20000

_ASSIGNED = re.compile(ASSIGNED, re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
# A run of fewer characters would be dropped, and no part of it could do better.
_HEX = re.compile("[0-9a-f]{24,}")
_TOKEN = re.compile(f"(?<![{TOKEN_CHARS}])[{TOKEN_CHARS}]{{{TOKEN_LENGTH},}}")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


class MarkovRatio:
    """Log-likelihood ratios of character pairs, random strings against ordinary ones."""

    def __init__(self, random: Iterable[str], ordinary: Iterable[str]):
        self.ratio = self._logs(random) - self._logs(ordinary)

    @staticmethod
    def _codes(text: str) -> np.ndarray:
        return np.frombuffer((" " + text.lower()).encode("ascii", "replace"), dtype=np.uint8)

    def _logs(self, strings: Iterable[str]) -> np.ndarray:
        counts = np.full((128, 128), 0.5)
        for text in strings:
            codes = self._codes(text)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        seen = counts[:, [ord(c) for c in "abcdefghijklmnopqrstuvwxyz0123456789_+/=-"]].sum(axis=1, keepdims=True)
        return np.log(counts / seen)

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio of the token's characters."""
        codes = self._codes(token)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def labelled_samples(documents: DataFrame) -> tuple[list[str], list[str]]:
    """Random and ordinary strings to train the models on.

    The random ones are hashes of document ids, written with three alphabets.
    The ordinary ones are long words of a bounded sample of documents, without
    what the patterns find; if there are too many, a hash chooses among them.
    """
    # Only ids are sorted, so that no task gets the texts of many others.
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    sample = documents.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
    plain = F.regexp_replace("text", f"(?i){ASSIGNED}|AKIA[A-Z0-9]+|[0-9a-fA-F]{{16,}}", " ")
    words = sample.select(F.explode(F.regexp_extract_all(plain, F.lit(f"[{TOKEN_CHARS}]*[A-Za-z][{TOKEN_CHARS}]{{5,}}"), F.lit(0))).alias("word"))
    ordinary = [row.word for row in words.distinct().orderBy(F.xxhash64("word"), "word").limit(SAMPLE_STRINGS).collect()]
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = documents.sparkSession.range(SAMPLE_STRINGS // 4).select(digest.alias("hex"), F.base64(F.unhex(digest)).alias("wide"))
    return [text for row in random.collect() for text in (row.hex, row.wide.rstrip("="))], ordinary


def find_spans(text: str, models: MarkovRatio | None = None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, ordered by start, then kind; in code points, end exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if models is not None:
        known = list(found)
        for m in _TOKEN.finditer(text):
            if models.score(m[0]) >= LEAST_RATIO and not any(start < m.end() and m.start() < end for start, _, end in known):
                found.append((m.start(), 3, m.end()))
    return [([*PATTERN_KINDS, RANDOM][kind], start, end) for start, kind, end in sorted(found)]


@lru_cache(maxsize=2)
def _models(ratio: bytes) -> MarkovRatio:
    models = MarkovRatio((), ())
    models.ratio = np.frombuffer(ratio).reshape(128, 128)
    return models


def find_secrets(frame: DataFrame, models: MarkovRatio, text_column: str = "text") -> DataFrame:
    """The frame with ``secrets``, an array of (kind, start, end) for each whole text.

    A null or empty text has none. Every row stays; a column already named
    ``secrets`` is replaced.
    """
    ratio = models.ratio.tobytes()

    def make(texts: pa.Array) -> list[pa.Array]:
        known = _models(ratio)
        rows = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text or "", known)] for text in texts.to_pylist()]
        return [pa.array(rows, type=pa.list_(_SPAN))]

    return with_text_columns(frame, text_column, make, [T.StructField("secrets", SPANS)])


def redact_secrets(frame: DataFrame, models: MarkovRatio, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The frame with every secret in the text replaced by ``mark``; overlapping ones by a single mark, null texts kept."""
    ratio = models.ratio.tobytes()

    def clean(text: str) -> str:
        parts, at = [], 0
        for _, start, end in find_spans(text, _models(ratio)):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([None if text is None else clean(text) for text in texts.to_pylist()], type=pa.string())]

    columns = frame.columns
    return with_text_columns(frame, text_column, make, [T.StructField(text_column, T.StringType())]).select(*columns)
