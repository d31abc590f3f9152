"""Near copies of documents, by an inverted join of MinHash signatures.

A document's set of word shingles has a signature of SIGNATURE least hashes.
Two documents collide where a coordinate has the same value in both. Documents
are posted under their coordinates' values, and a pair that collides in at least
LEAST_COLLISIONS coordinates is compared on its full sets.

- Prefix: such a pair meets in any SIGNATURE - LEAST_COLLISIONS + 1 coordinates
  of a document, so only the rarest values are posted.
- Skip: the commoner values are never merged; a candidate pair's signatures are
  compared instead, which counts all its collisions.
- Equal sets are one node, and a short posting list gives all its pairs. In a long
  one each set is compared with the same one first. What that leaves apart is
  compared with the whole list, in blocks that count all their common shingles at
  once and give only the links that join components. So no list gives all its
  pairs, yet no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.frames import stored, with_text_columns

SHINGLE_WORDS = 4
#: Least similarity, in percent of the joint set.
LEAST_PERCENT = 80
#: A pair at the least similarity has fewer than the least collisions once in 200,000 times.
SIGNATURE, LEAST_COLLISIONS = 40, 20
#: A list of up to so many sets gives all its pairs.
SHORT = 12
#: Sets compared with one first set, and sets of a block that a list is compared with, in a single task.
SHARE, BLOCK = 500, 1000

_KNOWN_WORDS = 100_000
_MIX = np.random.default_rng(7).integers(1 << 62, size=SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _MIX[:SHINGLE_WORDS]


class Shingler(dict):
    """Shingle sets of texts; keeps the hashes of words met before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, one without words has none."""
        words = (text or b"").lower().split()  # of bytes: A to Z, and the six ASCII blanks
        hashes = np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))
        width = min(len(words), SHINGLE_WORDS)
        if not width:
            return hashes
        joint = np.full(len(words) - width + 1, width, dtype=np.uint64)
        for place in range(width):
            joint += hashes[place : len(words) - width + 1 + place] * _PLACES[place]
        joint ^= joint >> np.uint64(31)
        joint *= np.uint64(0x9E3779B97F4A7C15)
        return np.unique(joint ^ (joint >> np.uint64(29)))


@cache
def _shingler() -> Shingler:
    return Shingler()


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each of the signature's hash functions."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024, None] * _MIX).min(axis=0), out=least)
    return least.view(np.int64)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles, node (a key of the set, null if empty) and signature of each document."""

    def make(texts: pa.Array) -> list[pa.Array]:
        shingler, counts, keys, signatures = _shingler(), [], [], []
        for text in texts.cast(pa.binary()).to_pylist():
            found = shingler.shingles(text)
            counts.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        return [pa.array(counts, type=pa.int64()), pa.array(keys, type=pa.binary()), pa.array(signatures, type=pa.list_(pa.int64()))]

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("node", T.BinaryType()), T.StructField("signature", T.ArrayType(T.LongType()))]
    return with_text_columns(documents.select("doc_id", F.md5("text").alias("text_key"), "text"), "text", make, fields).drop("text")


def rare_postings(nodes: DataFrame) -> DataFrame:
    """Each node (node, signature) under its rarest values: token, node. Values of one node alone are left out."""
    tokens = nodes.select("node", F.posexplode("signature").alias("place", "value")).select("node", F.xxhash64("place", "value").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    held = tokens.join(shared, "token").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))
    # Values that no other node has are the rarest, so they take up the first places of the prefix.
    alone = F.lit(SIGNATURE) - F.size("tokens")
    prefix = F.greatest(F.lit(SIGNATURE - LEAST_COLLISIONS + 1) - alone, F.lit(0))
    return held.select("node", F.explode(F.slice("tokens.token", F.lit(1), prefix)).alias("token"))


def first_pairs(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs to compare (a, b) from lists (token, node): all that collide often enough in short lists, those with the least node in long ones."""
    sized = postings.join(postings.groupBy("token").agg(F.count("*").alias("total"), F.min("node").alias("least")), "token")
    long = sized.filter((F.col("total") > SHORT) & (F.col("node") != F.col("least"))).select(F.col("least").alias("a"), F.col("node").alias("b"))
    short = sized.filter(F.col("total") <= SHORT).select("token", "node")
    pairs = short.withColumnRenamed("node", "a").join(short.withColumnRenamed("node", "b"), "token").filter("a < b").select("a", "b").distinct()
    of = lambda side: nodes.select(F.col("node").alias(side), F.col("signature").alias(f"signature_{side}"))
    same = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda x: x))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(same >= LEAST_COLLISIONS).select("a", "b").union(long).distinct()


def _in_tasks(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of the rows (leader, share, place, node), those of one leader and share in a task, ordered by place."""
    sent = rows.join(texts, "node").select("leader", "share", "place", "node", "text")
    return sent.repartition("leader", "share").sortWithinPartitions("leader", "share", "place")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    A pair's first text is sent once for up to SHARE second ones, which follow
    it in the same task.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    leaders = shares.select(F.col("a").alias("leader"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(0).alias("place"), F.col("a").alias("node"))
    share = F.pmod(F.xxhash64("b"), F.col("shares")).cast("int")
    followers = pairs.join(shares, "a").select(F.col("a").alias("leader"), share.alias("share"), F.lit(1).alias("place"), F.col("b").alias("node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, first = _shingler(), np.array([], dtype=np.uint64)
        for batch in batches:
            found = []
            for row, (place, text) in enumerate(zip(batch.column(2).to_pylist(), batch.column(4).cast(pa.binary()), strict=True)):
                own = shingler.shingles(text.as_py())
                if place == 0:
                    first = own
                    continue
                common = int((first[np.minimum(np.searchsorted(first, own), len(first) - 1)] == own).sum())
                if 100 * common >= LEAST_PERCENT * (len(first) + len(own) - common):
                    found.append(row)
            rows = pa.array(found, type=pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(3).take(rows)], names=["a", "b"])

    return _in_tasks(leaders.unionByName(followers), texts).mapInArrow(compare, "a binary, b binary")


class Block:
    """Sets that others are compared with, all at once."""

    def __init__(self, nodes: list[bytes], sets: list[np.ndarray]):
        self.nodes, self.sizes = nodes, np.array([len(s) for s in sets])
        owners, shingles = np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owners = owners[order]
        self.shingles, starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(starts, len(order))
        self.part = np.arange(len(sets))

    def links(self, node: bytes, own: np.ndarray) -> list[bytes]:
        """Nodes that the set is similar to: one of each part of the block that isn't joined yet, and then is."""
        at = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        at = at[self.shingles[at] == own]
        holders = [self.owners[a:b] for a, b in zip(self.ends[at], self.ends[at + 1], strict=True)]
        common = np.bincount(np.concatenate([*holders, np.array([], dtype=np.int64)]), minlength=len(self.nodes))
        similar = np.flatnonzero(100 * common >= LEAST_PERCENT * (self.sizes + len(own) - common))
        parts, first = np.unique(self.part[similar], return_index=True)
        if len(parts) > 1:
            self.part[np.isin(self.part, parts)] = parts[0]
        return [self.nodes[i] for i in similar[first] if self.nodes[i] != node]


def remaining_links(postings: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between components that still share a long list.

    Lists with the same least node are taken together. The sets outside their
    main component form blocks, and every set of the lists passes each block.
    """
    lists = postings.groupBy("token").agg(F.count("*").alias("total"), F.min("node").alias("leader")).filter(F.col("total") > SHORT)
    members = postings.join(lists, "token").select("leader", "node").distinct().join(labels, "node")
    parts = members.groupBy("leader", "component").agg(F.count("*").alias("n")).groupBy("leader").agg(F.sum("n").alias("total"), F.max(F.struct("n", "component")).alias("main"))
    blocks = parts.filter("total > main.n").select("leader", F.col("main.component").alias("main"), F.ceil((F.col("total") - F.col("main.n")) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "leader")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    held = members.filter("component != main").select("leader", own.alias("share"), F.lit(0).alias("place"), "node")
    passing = members.select("leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("share"), F.lit(1).alias("place"), "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, block, nodes, sets, group = _shingler(), None, [], [], None
        for batch in batches:
            a, b = [], []
            for leader, share, place, node, text in zip(*(column.to_pylist() for column in batch.columns[:4]), batch.column(4).cast(pa.binary()), strict=True):
                own = shingler.shingles(text.as_py())
                if (leader, share) != group:
                    group, block, nodes, sets = (leader, share), None, [], []
                if place == 0:
                    nodes.append(node)
                    sets.append(own)
                elif nodes:
                    block = block or Block(nodes, sets)
                    found = block.links(node, own)
                    a += [node] * len(found)
                    b += found
            yield pa.RecordBatch.from_arrays([pa.array(a, type=pa.binary()), pa.array(b, type=pa.binary())], names=["a", "b"])

    return _in_tasks(held.unionByName(passing), texts).mapInArrow(compare, "a binary, b binary")


def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (node, component) after joining the components that links (a, b) touch.

    Every component takes the least label next to it, and links then lead
    between the new labels. Labels are hashes, so few steps are needed.
    """
    of = labels.select(F.col("node").alias("a"), F.col("component").alias("left")), labels.select(F.col("node").alias("b"), F.col("component").alias("right"))
    links = stored(links.join(of[0], "a").join(of[1], "b").filter("left != right").select(F.col("left").alias("a"), F.col("right").alias("b")).distinct(), "near-copy-links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy(F.col("a").alias("component")).agg(F.least(F.first("a"), F.min("b")).alias("next")), "near-copy-steps")
        labels = labels.join(least, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        a, b = least.select(F.col("component").alias("a"), F.col("next").alias("to_a")), least.select(F.col("component").alias("b"), F.col("next").alias("to_b"))
        links = stored(links.join(a, "a").join(b, "b").filter("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "near-copy-links")
    return stored(labels, "near-copy-labels")


def _grouped(documents: DataFrame) -> DataFrame:
    """doc_id, text_key and n_shingles of each row with the component of its set, null without words."""
    sets = stored(shingle_sets(documents), "shingle-sets")
    first = sets.filter("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    # Rows with equal sets have equal signatures, so any one will do.
    picked = sets.join(first.select(F.col("node"), "first.*").withColumnsRenamed({"doc_id": "first_id", "text_key": "first_key"}), "node")
    is_first: Column = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
    nodes = stored(picked.filter(is_first).select("node", "doc_id", "text_key", "signature").dropDuplicates(["node"]), "near-copy-nodes")
    postings = stored(rare_postings(nodes), "near-copy-postings")
    labels = stored(postings.select("node", F.col("node").alias("component")).distinct(), "near-copy-labels")
    wanted = nodes.join(labels, "node", "left_semi").select("node", F.col("doc_id").alias("at"), "text_key")
    texts = documents.select("doc_id", "text").withColumn("text_key", F.md5("text")).join(wanted, "text_key").filter(F.col("doc_id").eqNullSafe(F.col("at")))
    texts = stored(texts.select("node", "text"), "near-copy-texts")
    pairs = stored(first_pairs(postings, nodes), "near-copy-pairs")
    labels = connect(labels, similar_pairs(pairs, texts))
    labels = connect(labels, remaining_links(postings, labels, texts))
    return sets.join(labels, "node", "left").select("doc_id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component"))


def find_near_copies(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its group of near copies.

    Returns doc_id, n_shingles, component_id (the least doc_id that links of
    similar documents lead to) and kept (whether that is its own). Equal texts
    are in one group. A document without words is linked with nothing. Rows with
    the same doc_id are judged by their own texts; a null doc_id is only a
    group's id if the group has no other. Other columns are ignored.
    """
    grouped = _grouped(documents)
    ids = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(ids, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, that of the least doc_id, with all columns.

    Documents without words are in no group and all stay.
    """
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    kept = stored(_grouped(documents.filter(worded)).groupBy("component").agg(first).select("first.doc_id", "first.text_key"), "near-copies-kept")
    keyed = documents.filter(worded).select(F.col("doc_id").alias("id"), F.md5("text").alias("text_key"), F.struct("*").alias("row"))
    chosen = keyed.join(kept, (keyed.text_key == kept.text_key) & keyed.id.eqNullSafe(kept.doc_id), "left_semi").dropDuplicates(["id", "text_key"])
    return chosen.select("row.*").unionByName(documents.filter(~worded))
