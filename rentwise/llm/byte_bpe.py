"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are short. Each part is encoded by itself, and
neighbours are joined on the way up. Only tokens near the cut can differ from
those of the joined text, so a join encodes a window around the cut again. The
window grows on both sides until it ends between a character that isn't white
space and one that is. The split pattern never lets a match run across such a
place, nor does it look back, so what lies outside stays as it was.

Decoding concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rentwise.llm.frames import with_text_columns

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Parts of at most so many characters, or so many tokens, are not halved.
PART_CHARS = 4096
PART_TOKENS = 4096

_BLANKS = b" \t\n\r\x0b\x0c"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _ends_solid(token: bytes) -> bool:
    """Whether the token's last character is complete and not white space."""
    start = len(token) - 1
    while start > 0 and token[start] & 0xC0 == 0x80:
        start -= 1
    try:
        return not token[start:].decode().isspace()
    except UnicodeDecodeError:
        return False


class TreeCodec:
    """Encodes and decodes one text at a time with the ranks of one file."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, part_chars: int = PART_CHARS):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
        self.part_chars = part_chars
        self.tokens = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            self.tokens[rank] = token
        self.starts_blank = [token[:1] in _BLANKS and token != b"" for token in self.tokens]
        self.ends_solid = [token != b"" and _ends_solid(token) for token in self.tokens]

    def encode(self, text: str) -> list[int]:
        """Token ids of the text, without special tokens."""
        if len(text) <= self.part_chars:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Token ids of two neighbouring texts as one text, from the ids of each."""
        start, end = len(left), 0
        while start > 0:
            start -= 1
            if start == 0 or self.ends_solid[left[start - 1]] and self.starts_blank[left[start]]:
                break
        while end < len(right):
            end += 1
            if end == len(right) or self.ends_solid[right[end - 1]] and self.starts_blank[right[end]]:
                break
        window = b"".join([self.tokens[i] for i in left[start:] + right[:end]]).decode()
        return left[:start] + self.encoding.encode_ordinary(window) + right[end:]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the text that the ids stand for."""
        if len(ids) <= PART_TOKENS:
            return b"".join([self.tokens[i] for i in ids])
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> TreeCodec:
    return TreeCodec(ranks)


def encode_texts(frame: DataFrame, ranks: bytes, text_column: str = "text") -> DataFrame:
    """The frame with ``token_ids``, the ids of each whole text.

    ``ranks`` is a rank file's content (see read_ranks). A null text counts as
    empty, and an empty one has no ids. Every row stays, repeated rows too; a
    column already named ``token_ids`` is replaced.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        codec = _codec(ranks)
        ids = [np.array(codec.encode(text or ""), dtype=np.int32) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))]

    return with_text_columns(frame, text_column, make, [T.StructField("token_ids", T.ArrayType(T.IntegerType()))])


def decode_ids(frame: DataFrame, ranks: bytes, ids_column: str = "token_ids") -> DataFrame:
    """The frame with ``decoded``, the bytes that each row's ids stand for; null ids give no bytes."""

    def make(rows: pa.Array) -> list[pa.Array]:
        codec = _codec(ranks)
        ends = np.cumsum([0, *(len(ids or ()) for ids in rows)])
        ids = rows.flatten().to_pylist()
        return [pa.array([codec.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], type=pa.binary())]

    return with_text_columns(frame, ids_column, make, [T.StructField("decoded", T.BinaryType())])
