"""Long strings that repeat anywhere in a corpus, found with run-length indexes.

Every string of REPEAT bytes has an anchor, the least hash of the short grams in
it, which depends on the string alone. A text falls into segments: stretches of
string starts with the same anchor. Equal strings therefore lie in segments with
the same anchor.

- Segments whose whole content repeats are settled by counting.
- Different segments with the same anchor meet in one task. It builds their
  Burrows-Wheeler transform, compressed to its runs, with a sample at each run's
  head: where the head's suffix and the suffix sorted before it lie, and how long
  they match. Inside a run the match of the next position is one shorter, so the
  samples alone give the matching statistics of every position.
- An anchor with too many different segments for a task is settled by counting
  the hashes of its strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm.frames import stored, with_text_columns

#: Length in bytes of the shortest string that counts as repeated, and of the grams that anchors are chosen from.
REPEAT, GRAM = 400, 64
#: Bytes that one index covers, about. Small ones are sorted fastest, as more ranks fit into a number.
INDEX_BYTES = 1 << 16
#: An anchor with more different segments isn't indexed; its strings are counted.
MOST_SEGMENTS = 8192

_BASE = 0x9E3779B97F4A7C15
_TOP = np.iinfo(np.uint64).max


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and of its inverse modulo 2 ** 64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


class Hasher:
    """Hashes of all strings of a text, from the sums of its bytes weighted by powers."""

    def __init__(self, data: bytes):
        weights, self.inverse = _powers(1 << max(17, len(data).bit_length()))
        values = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * weights[: len(data)], out=self.sums[1:])

    def strings(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash of each string from a start to its end."""
        return (self.sums[ends] - self.sums[starts]) * (self.inverse[starts] if isinstance(starts, np.ndarray) else self.inverse[: len(self.sums[starts])])


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each window, by running minima from both ends of blocks as long as the window."""
    blocks = np.concatenate([values, np.full(-len(values) % width, _TOP)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first string start, number of string starts, and whether a string may repeat inside, of each segment."""
    if len(data) < REPEAT:
        return (np.array([], dtype=np.uint64),) * 2 + (np.array([], dtype=np.int64),) * 2 + (np.array([], dtype=bool),)
    hasher = Hasher(data)
    grams = _mixed(hasher.strings(slice(None, -GRAM), slice(GRAM, None)))
    anchors = _least_in_windows(grams, REPEAT - GRAM + 1)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    sizes = np.diff(np.append(starts, len(anchors)))
    # If a string repeats inside, a first string begins with the anchor's gram and another ends with it, at different places.
    begin, end = np.flatnonzero(anchors == grams[: len(anchors)]), np.flatnonzero(anchors == grams[REPEAT - GRAM :])
    owners = np.searchsorted(starts, np.concatenate([begin, end]), side="right") - 1
    places = np.concatenate([begin, end + REPEAT - GRAM])
    least, most = np.full(len(starts), len(data)), np.zeros(len(starts), dtype=np.int64)
    np.minimum.at(least, owners, places)
    np.maximum.at(most, owners, places)
    return anchors[starts], hasher.strings(starts, starts + sizes + REPEAT - 1), starts, sizes, most > least


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes in sorted order, and the ranks of all strings of some lengths that led to it. The last code must be unique.

    As many ranks of neighbouring strings as fit into 63 bits are sorted as one number,
    which ranks strings that are as many times longer. The last ranks are the suffixes' places.
    """
    ranks, length = [(1, codes)], 1
    while True:
        places = ranks[-1][1] + 1
        bits = int(places.max()).bit_length()
        joined = places.copy()
        for step in range(length, length * (63 // bits), length):
            joined <<= bits
            joined[:-step] |= places[step:]
        order = np.argsort(joined)
        joined, places = joined[order], np.empty_like(places)
        places[order] = np.cumsum(np.concatenate([[False], joined[1:] != joined[:-1]]))
        length *= 63 // bits
        ranks.append((length, places))
        if places[order[-1]] == len(codes) - 1:
            return order, ranks


class RunLengthIndex:
    """Matches within a text, from the heads of the runs in its Burrows-Wheeler transform."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        order, ranks = suffix_order(codes)
        places, before = ranks[-1][1], codes[order - 1]
        # A run starts where the character before the suffix changes.
        head = np.concatenate([[True], before[1:] != before[:-1]])
        heads = np.sort(order[head])
        heads = heads[places[heads] > 0]
        self.heads, self.others = heads, order[places[heads] - 1]
        self.lengths = self._match(ranks)

    def _match(self, ranks: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """How long the text at each head equals that at its neighbour, by the longest strings with equal ranks first."""
        lengths = np.zeros(len(self.heads), dtype=np.int64)
        for length, places in reversed(ranks[:-1]):
            active = np.arange(len(self.heads))
            while len(active):
                active = active[places[self.heads[active] + lengths[active]] == places[self.others[active] + lengths[active]]]
                lengths[active] += length
        return lengths

    def repeated(self, least: int) -> np.ndarray:
        """Whether a string of ``least`` codes from each position starts anywhere else."""
        ends = np.minimum(np.append(self.heads[1:], self.size), self.heads + self.lengths - least + 1)
        long = ends > self.heads
        change = np.zeros(self.size + 1, dtype=np.int64)
        for starts in (self.heads[long], self.others[long]):
            np.add.at(change, starts, 1)
            np.add.at(change, starts + (ends - self.heads)[long], -1)
        return np.cumsum(change[:-1]) > 0


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _segment_rows(texts: DataFrame) -> DataFrame:
    """Segments (text_key, anchor, content, start, size, loops) of texts (text_key, text)."""
    names = ["text_key", "anchor", "content", "start", "size", "loops"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [segments(text) for text in part.column(1).cast(pa.binary()).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
                anchors, contents, starts, sizes, loops = (np.concatenate(column) for column in zip(*found, strict=True))
                columns = (anchors.view(np.int64), contents.view(np.int64), starts.astype(np.int32), sizes.astype(np.int32), loops)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *map(pa.array, columns)], names=names)

    return texts.mapInArrow(cut, "text_key binary, anchor long, content long, start int, size int, loops boolean")


def _indexed_matches(pieces: DataFrame) -> DataFrame:
    """Repeated string starts of the pieces (anchor, content, piece): anchor, content, first, n."""

    def search(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        # Each piece ends with a code of its own, so no match crosses its end.
        lengths = np.array([len(piece) + 1 for _, _, piece in pieces])
        ends = np.cumsum(lengths)
        codes = np.frombuffer(b"\0".join([piece for _, _, piece in pieces]) + b"\0", dtype=np.uint8).astype(np.int64)
        codes[ends - 1] = 256 + np.arange(len(pieces))
        first, n = _ranges(RunLengthIndex(codes).repeated(REPEAT))
        owner = np.searchsorted(ends, first, side="right")
        anchors, contents = (np.array([piece[i] for piece in pieces], dtype=np.int64)[owner] for i in (0, 1))
        starts = first - (ends - lengths)[owner]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors, contents, starts.astype(np.int32), n.astype(np.int32))], names=["anchor", "content", "first", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > INDEX_BYTES and row[0] != held[-1][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield search(held)

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, content long, first int, n int")


def _counted_matches(pieces: DataFrame) -> DataFrame:
    """The same as _indexed_matches, by counting string hashes over all tasks."""

    def hashes(column: pa.Array) -> list[pa.Array]:
        found = [Hasher(piece).strings(slice(None, -REPEAT), slice(REPEAT, None)).view(np.int64) for piece in column.to_pylist()]
        return [pa.array(found, type=pa.list_(pa.int64()))]

    strings = with_text_columns(pieces, "piece", hashes, [T.StructField("strings", T.ArrayType(T.LongType()))]).drop("piece")
    strings = strings.select("anchor", "content", F.posexplode("strings").alias("first", "string"))
    shared = strings.groupBy("anchor", "string").agg(F.count("*").alias("times")).filter("times > 1")
    return strings.join(shared, ["anchor", "string"]).select("anchor", "content", "first", F.lit(1).alias("n"))


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where repeated strings start in the texts (text_key, text): text_key and ranges of (first, n)."""
    rows = stored(_segment_rows(texts), "segments")
    kinds = rows.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(F.struct("text_key", "start", "size")).alias("at"), F.max("loops").alias("loops"))
    shared = kinds.groupBy("anchor").agg(F.sum("times").alias("total"), F.count("*").alias("kinds"), F.max("loops").alias("any_loops")).filter("total > 1 OR any_loops")
    kinds = stored(kinds.join(shared, "anchor").select("anchor", "content", "times", "kinds", "loops", "at"), "shared-segments")
    whole = rows.join(kinds.filter("times > 1").select("anchor", "content"), ["anchor", "content"]).select("text_key", F.col("start").alias("first"), F.col("size").alias("n"))

    wanted = kinds.filter("kinds > 1 OR loops").groupBy("at.text_key").agg(F.collect_list(F.struct("anchor", "content", "kinds", "at.start", "at.size")).alias("segments"))
    cut = texts.join(wanted, "text_key").select(F.col("text").cast("binary").alias("data"), F.explode("segments").alias("segment"))
    piece = F.substring("data", F.col("segment.start") + 1, F.col("segment.size") + REPEAT - 1).alias("piece")
    # Copies of a text give the same pieces again.
    pieces = stored(cut.select("segment.anchor", "segment.content", "segment.kinds", piece).dropDuplicates(["anchor", "content"]), "segment-pieces")
    matches = _indexed_matches(pieces.filter(F.col("kinds") <= MOST_SEGMENTS).drop("kinds")).unionByName(_counted_matches(pieces.filter(F.col("kinds") > MOST_SEGMENTS).drop("kinds")))
    partly = matches.join(kinds.filter("times = 1"), ["anchor", "content"]).select("at.text_key", (F.col("at.start") + F.col("first")).alias("first"), "n")
    return whole.unionByName(partly).groupBy("text_key").agg(F.collect_set(F.struct("first", "n")).alias("ranges"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) without the bytes that repeated strings cover.

    A byte goes if it lies in a string of REPEAT bytes that also starts anywhere
    else, in the same text too; a repeated row is elsewhere. Returns doc_id,
    n_bytes, removed (start and end of each removed run, in bytes) and kept (the
    remaining bytes). A null text counts as empty. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.unhex(F.md5("text")))
    marked = texts.join(repeated_starts(texts.select("text_key", "text")), "text_key", "left").select("doc_id", F.struct("text", "ranges").alias("marked"))

    def clean(column: pa.Array) -> list[pa.Array]:
        removed, kept = [], []
        texts = column.field(0).cast(pa.binary()).to_pylist()
        for text, ranges in zip(texts, column.field(1).to_pylist(), strict=True):
            covered = np.zeros(len(text) + 1, dtype=np.int32)
            for x in ranges or ():
                covered[x["first"]] += 1
                covered[x["first"] + x["n"] + REPEAT - 1] -= 1
            starts, lengths = _ranges(np.cumsum(covered[:-1]) > 0)
            ends = starts + lengths
            removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            kept.append(b"".join([text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)]))
        return [pa.array(list(map(len, texts)), type=pa.int64()), pa.array(removed, type=pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, type=pa.binary())]

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("removed", T.ArrayType(span)), T.StructField("kept", T.BinaryType())]
    return with_text_columns(marked, "marked", clean, fields).select("doc_id", "n_bytes", "removed", "kept")
