"""Language identification in two steps: the language family, then the language within it.

A text is a vector of hashed character n-grams. Linear support vector machines
tell each family from the others. Within the chosen family, one machine for each
pair of languages votes, so that close relatives are only told apart by what
sets them apart from each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.frames import with_text_columns

#: Answer for a text without letters, and for every text if no language could be learned.
UNDETERMINED = "und"
#: Families of common languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
    "indo-aryan": ["hi", "ur", "bn", "mr"],
}
#: Length of the vector.
FEATURES = 4096
#: The machines are trained on so many texts of each language at most, chosen by a hash of their rows.
SAMPLE_PER_LANGUAGE = 500


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def featurize(text: str) -> np.ndarray | None:
    """Scaled counts of the text's 1-, 2- and 3-grams of letters and gaps; None if it has no letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    letters = _letters()[codes]
    if not letters.any():
        return None
    codes = np.concatenate([[0], codes * letters, [0]]).astype(np.uint32)
    middle, hashed = codes[1:-1], np.zeros(FEATURES)
    keep = middle > 0
    for gram in (middle, middle * np.uint32(31) + codes[:-2] * np.uint32(40503), codes[:-2] * np.uint32(961) + middle * np.uint32(31) + codes[2:]):
        mixed = (gram[keep] * np.uint32(2654435761)) >> np.uint32(20)
        hashed += np.bincount(mixed, minlength=FEATURES)
    hashed = np.sqrt(hashed)
    return (hashed / np.linalg.norm(hashed)).astype(np.float32)


def _machine(rows: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, of a linear machine with squared hinge loss; both sides count the same."""
    rows = np.hstack([rows, np.ones((len(rows), 1), dtype=np.float32)])
    side = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        new = ahead - np.float32(0.25) * (np.float32(penalty) * ahead - 2 * (share * side * short) @ rows)
        weights, ahead = new, new + np.float32(step / (step + 3)) * (new - weights)
    return weights


class LanguageModel:
    """Machines for families and for pairs of languages, trained from labelled vectors; without any, it knows no language."""

    def __init__(self, rows: np.ndarray, languages: Sequence[str]):
        known, labels = sorted(set(languages)), np.array(languages)
        family_of = {lang: next((name for name, members in FAMILIES.items() if lang in members), lang) for lang in known}
        families = np.array([family_of[lang] for lang in languages])
        self.members = {name: [lang for lang in known if family_of[lang] == name] for name in sorted(set(families))}
        self.family_machines = {name: _machine(rows, families == name) for name in self.members} if len(self.members) > 1 else {}
        self.pair_machines = {}
        for members in self.members.values():
            for first, second in combinations(members, 2):
                either = (labels == first) | (labels == second)
                self.pair_machines[first, second] = _machine(rows[either], labels[either] == first)

    def predict(self, vector: np.ndarray | None) -> tuple[str, float]:
        """The language and a score from 0 to 1."""
        if vector is None or not self.members:
            return UNDETERMINED, 0.0
        margin = lambda weights: float(vector @ weights[:-1] + weights[-1])
        score, family = 1.0, next(iter(self.members))
        if self.family_machines:
            margins = {name: margin(weights) for name, weights in self.family_machines.items()}
            family = max(margins, key=margins.get)
            score = _chance(margins[family])
        members = self.members[family]
        votes = {lang: [0, 0.0] for lang in members}
        for first, second in combinations(members, 2):
            won = margin(self.pair_machines[first, second])
            votes[first if won > 0 else second][0] += 1
            votes[first][1] += won
            votes[second][1] -= won
        best = max(members, key=lambda lang: votes[lang])
        return best, score * (_chance(votes[best][1] / (len(members) - 1)) if len(members) > 1 else 1.0)


def _chance(margin: float) -> float:
    return float(1 / (1 + np.exp(-3 * np.clip(margin, -10, 10))))


def train(documents: DataFrame, usable: Column | None = None, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from the texts and non-null ``lang`` labels of ``documents`` (doc_id, text, lang).

    ``usable`` says which rows may be learned from. ``sample`` bounds the texts
    of each language, copies of a row counted once; their vectors, of a fixed
    length, are what reaches the driver. Texts without letters teach nothing. If no text is left, the model
    knows no language.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & (F.lit(True) if usable is None else usable))
    # Ids can be null or repeated, so a row goes by a hash of all that it holds.
    labelled = labelled.select("lang", "text", F.xxhash64("doc_id", "lang", "text").alias("row"))
    order = Window.partitionBy("lang").orderBy("row")
    chosen = labelled.select("lang", "row").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample).select("row")
    texts = labelled.join(F.broadcast(chosen), "row", "left_semi")

    def make(column: pa.Array) -> list[pa.Array]:
        vectors = [featurize(text or "") for text in column.to_pylist()]
        return [pa.array([None if v is None else v.tobytes() for v in vectors], type=pa.binary())]

    vectors = with_text_columns(texts, "text", make, [T.StructField("vector", T.BinaryType())]).filter("vector is not null")
    # Copies of a chosen row came back with it.
    rows = vectors.select("row", "lang", "vector").dropDuplicates(["row"]).select("lang", "vector").collect()
    rows.sort()
    vectors = np.frombuffer(b"".join(row.vector for row in rows), dtype=np.float32).reshape(-1, FEATURES)
    return LanguageModel(vectors, [row.lang for row in rows])


def predict(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, judged by the whole text alone.

    A null text, or one without a letter, gets ``und`` and score 0, and so does
    every text if the model knows no language. Columns already named so are
    replaced; every row stays.
    """

    def make(column: pa.Array) -> list[pa.Array]:
        found = [model.predict(featurize(text or "")) for text in column.to_pylist()]
        return [pa.array([lang for lang, _ in found], type=pa.string()), pa.array([score for _, score in found], type=pa.float64())]

    return with_text_columns(documents, text_column, make, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
