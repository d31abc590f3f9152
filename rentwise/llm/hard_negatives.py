"""Hard negatives: for an anchor and a positive, the other-label rows that score just below the positive.

Scores are inner products of whole-number vectors. All candidates of a group are
scored at once: for each component, the candidates' values stand side by side in
the fields of one wide integer. Values are biased so that none is negative, and
fields are wide enough that sums never reach the next one. Multiplying each of these
integers by the anchor's component and adding up leaves every candidate's product
in its field, from which the bias is taken off again.
"""

from __future__ import annotations

from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.frames import stored
from rentwise.llm.whole_vectors import matrix, meet, one_per_id


class PackedVectors:
    """Vectors packed by component, whose inner products with an anchor come from one multiplication a component."""

    def __init__(self, vectors: np.ndarray, bias: int, largest: int):
        """``bias`` makes all components of vectors and anchors non-negative; none then exceeds ``largest``."""
        self.bias, self.count = bias, len(vectors)
        bits = (vectors.shape[1] * largest * largest).bit_length()
        self.field = "<u4" if bits <= 32 else "<u8"
        self.width = int(self.field[-1])
        raised = vectors + bias
        self.packed = [int.from_bytes(component.astype(self.field).tobytes(), "little") for component in raised.T]
        self.sums = vectors.sum(axis=1)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """Exact inner product of each vector with the anchor."""
        raised = (anchor + self.bias).tolist()
        total = sum(map(mul, raised, self.packed))
        fields = np.frombuffer(total.to_bytes(self.count * self.width, "little"), self.field).astype(np.int64)
        # (a + b)(c + b) summed is ac + b(a + b) + bc summed.
        return fields - self.bias * (sum(raised) + self.sums)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, label and ``vector`` (whole numbers); ``is_anchor`` is an
    SQL condition that chooses the anchors. An anchor's positives are the ``positives``
    other rows of its label that score highest. For each of them the result has the
    first ``negatives`` rows of other labels that score from ``least`` to ``most`` percent
    of the positive: anchor_id, positive_id, rank (from 1), negative_id and both scores.
    Higher scores come first, then smaller ids; where fewer rows qualify, all are returned.

    Rows without a label take no part. Of rows that share a vec_id one takes part.
    """
    rows = stored(one_per_id(vectors.filter(F.col("label").isNotNull()).select("vec_id", "label", "vector")), "negatives-rows")
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    bias = max(0, -(low or 0))
    largest = bias + max(0, high or 0)
    anchors = rows.filter(is_anchor)

    def find_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            packed, ids = PackedVectors(matrix(held["vector"]), bias, largest), held["vec_id"].to_numpy()
            for anchor_id, anchor in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"]), strict=True):
                scores = packed.scores(anchor)
                best = np.lexsort((ids, -scores))[: positives + 1]
                found += [(anchor_id, int(ids[i]), int(scores[i])) for i in best if ids[i] != anchor_id]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    same_label = meet(anchors, rows, "label").applyInArrow(find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = stored(same_label.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives), "negatives-positives")
    pairs = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def find_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            packed = PackedVectors(matrix(held["vector"]), bias, largest)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            for anchor_id, label, anchor, own in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"]), asked["positives"].to_pylist(), strict=True):
                scores = packed.scores(anchor)
                lowest = min(p["positive_score"] for p in own)
                near = np.flatnonzero((labels != label) & (scores >= -(-least * lowest // 100)))
                near = near[np.lexsort((ids[near], -scores[near]))]
                falling = -scores[near]
                for positive in own:
                    score = positive["positive_score"]
                    first = np.searchsorted(falling, -(most * score // 100))
                    for i in near[first : first + negatives]:
                        if 100 * int(scores[i]) >= least * score:
                            found.append((anchor_id, positive["positive_id"], int(ids[i]), score, int(scores[i])))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    below = meet(anchors.join(pairs, "vec_id"), rows).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = below.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
