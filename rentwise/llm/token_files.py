"""Token ids in binary files of independent zstandard frames with a seek table.

A file is a row of zstandard frames, followed by a skippable frame that holds
the seek table: the compressed size, the size and the checksum of every frame,
in the public seekable format. A frame holds the ids of whole documents, as
little-endian unsigned 32-bit integers. A reader that wants a few documents
reads the table, then only those documents' frames.

Tasks write files under names of their own. The index of documents, a Parquet
table that Spark commits as a whole, names the files that count; what a lost or
repeated task has left is in no index and is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: A frame is closed when it holds so many bytes of ids.
FRAME_BYTES = 1 << 18
#: Ids are kept for so many words met before, of so many characters at most.
KNOWN_WORDS, KNOWN_CHARS = 1_000_000, 64

# Letters whose small form is one letter, too, then marks that can't change them.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# Numbers of the public seekable format: skippable frame, seek table, descriptor with checksums.
_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80

_INDEX = "doc_id long, file string, frame int, first_in_frame long, first_in_file long, n_tokens long"


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Content of a tokenizer file, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Bytes of ids by word. No token runs across white space, so a text's ids are those of its words.

    Most words are letters, perhaps with punctuation behind them. The tokenizer
    takes these two apart and ignores case, so both parts are kept by
    themselves, and all new runs of letters are encoded in one call.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.parts: dict[str, bytes] = {"": b""}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        new = set(filterfalse(self.__contains__, words))
        if new:
            self.learn(new)
        ids = b"".join(map(self.__getitem__, words))
        if new and max(map(len, new)) > KNOWN_CHARS:
            for word in new:
                if len(word) > KNOWN_CHARS:
                    del self[word]
        if len(self) > KNOWN_WORDS:
            self.clear()
        return ids

    def learn(self, words: set[str]) -> None:
        """Adds the ids of new words."""
        if len(self.parts) > KNOWN_WORDS:
            self.parts = {"": b""}
        parts = self.parts
        found = [_PLAIN_WORD.fullmatch(word) if len(word) <= KNOWN_CHARS else None for word in words]
        plain = [(word, match[1].lower(), match[2]) for word, match in zip(words, found, strict=True) if match]
        runs = list({letters for _, letters, _ in plain if letters not in parts})
        if runs:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(runs)], add_special_tokens=False)[0].ids, dtype="<u4")
            data, at = ids.tobytes(), 0
            for run, end in zip(runs, (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist(), strict=True):
                parts[run], at = data[at:end], end
        self.look_up(parts, {marks for _, _, marks in plain if marks not in parts})
        self.look_up(self, [word for word, match in zip(words, found, strict=True) if not match])
        for word, letters, marks in plain:
            self[word] = parts[letters] + parts[marks] if marks else parts[letters]

    def look_up(self, known: dict[str, bytes], words: Iterable[str]) -> None:
        """Adds the tokenizer's ids of each word to ``known``."""
        words = list(words)
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False) if words else [], strict=True):
            known[word] = np.array(found.ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


class FrameWriter:
    """Writes frames to an open stream, then the seek table."""

    def __init__(self, stream):
        self.stream = stream
        self.table: list[tuple[int, int, int]] = []
        self.parts: list[bytes] = []
        self.held = 0
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, data: bytes) -> tuple[int, int]:
        """Puts one document into the current frame; returns the frame's number and the offset in it."""
        at = len(self.table), self.held
        self.parts.append(data)
        self.held += len(data)
        if self.held >= FRAME_BYTES:
            self.end_frame()
        return at

    def end_frame(self) -> None:
        content = b"".join(self.parts)
        packed = self.compressor.compress(content)
        self.stream.write(packed)
        self.table.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.parts, self.held = [], 0

    def close(self) -> None:
        if self.parts:
            self.end_frame()
        entries = b"".join(struct.pack("<III", *entry) for entry in self.table)
        footer = struct.pack("<IBI", len(self.table), _CHECKSUMS, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self.stream.close()


class FrameReader:
    """Reads single frames of a file that can be opened at any place."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        entries = file.read_at(12 * count, size - 9 - 12 * count)
        self.table = list(struct.iter_unpack("<III", entries))
        self.starts = np.cumsum([0] + [packed for packed, _, _ in self.table]).tolist()

    def frame(self, number: int) -> bytes:
        """Content of one frame; an error if its checksum doesn't hold."""
        packed, length, checksum = self.table[number]
        content = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.starts[number]), max_output_size=length)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content


def _open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return pa.fs.LocalFileSystem(), folder
    return pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def write_token_files(documents: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Encodes ``documents`` (doc_id, text) into files of the folder, in ascending doc_id order.

    Returns the index, one row per document: its file, frame and place. Every
    document ends with the id END_ID; a null text counts as empty and has that
    id alone. Documents with a null doc_id come first; repeated doc_ids stay, in
    the order of their texts. Other columns are ignored. The folder must be one
    that every executor can reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, at = _encoder(vocabulary), None, 0
        end = np.array([END_ID], dtype="<u4").tobytes()
        name = f"ids-{uuid.uuid4().hex}.zst"
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if writer is None:
                    system, path = _open_folder(folder)
                    system.create_dir(path, recursive=True)
                    writer = FrameWriter(system.open_output_stream(f"{path}/{name}", compression=None))
                data = encoder.encode(text.as_py() or "") + end
                frame, offset = writer.add(data)
                rows.append((doc_id, name, frame, offset // 4, at, len(data) // 4))
                at += len(data) // 4
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, type=kind) for column, kind in zip(zip(*rows, strict=True), _ARROW, strict=True)], names=_NAMES
                )
        if writer is not None:
            writer.close()

    # Ranges are found from a sample of ids on the driver; texts would make it grow with their length.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(write, _INDEX)
    index.write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


_NAMES = [column.split()[0] for column in _INDEX.split(", ")]
_ARROW = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def read_token_files(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """Documents read back from the folder: doc_id, start, n_tokens and ids (little-endian bytes).

    ``start`` counts the ids of all documents before it. Give a filtered
    ``index`` to read only some documents: no other frame is decompressed.
    """
    whole = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    files = whole.groupBy("file").agg(
        F.sum("n_tokens").alias("in_file"), F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"), F.max("doc_id").alias("last")
    )
    # One row a file: few enough for a single ordered sum. Files with a shared first document are told apart by their last.
    before = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("before"))
    wanted = (whole if index is None else index).join(files, "file")
    located = wanted.select("doc_id", (F.col("before") + F.col("first_in_file")).alias("start"), "n_tokens", "file", "frame", "first_in_frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        name, number, reader, content = None, None, None, b""
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part, ids = batch.slice(first, 512), []
                places = zip(*(part.column(i).to_pylist() for i in (2, 3, 4, 5)), strict=True)
                for n_tokens, file, frame, offset in places:
                    if file != name:
                        name, number, reader = file, None, FrameReader(system.open_input_file(f"{path}/{file}"))
                    if frame != number:
                        number, content = frame, reader.frame(frame)
                    ids.append(content[4 * offset : 4 * (offset + n_tokens)])
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(ids, type=pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    # A frame's documents go to one task, which decompresses the frame once.
    grouped = located.repartition("file", F.expr("frame div 64")).sortWithinPartitions("file", "frame", "first_in_frame")
    return grouped.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
