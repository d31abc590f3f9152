"""Token ids against the tokenizer libraries, and files read back."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentwise.llm import byte_bpe, token_files


def texts():
    rng = random.Random(1)
    pieces = ["a", "B", "é", "ß", "日本", "😀", " ", "  ", "\n", "\t", "12", "'s", "'ll", ".", "!!", " ", " ", "\x1c", "\x85", "\u0301", "İ", "Σ", "'", "É,", "<|endoftext|>"]
    return [None, "", " ", "x" * 300, " " * 300] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(200))) for _ in range(300)]


def test_tree_encoding_equals_the_library():
    codec = byte_bpe.TreeCodec(byte_bpe.read_ranks(), part_chars=7)
    for text in texts():
        ids = codec.encode(text or "")
        assert ids == codec.encoding.encode_ordinary(text or "")
        assert codec.decode(ids) == (text or "").encode()


def test_frames_keep_rows_and_replace_clashing_columns(spark):
    rows = spark.createDataFrame([(1, "ab c"), (1, "ab c"), (2, None)], "doc_id long, text string").withColumn("token_ids", F.lit("clashes"))
    ranks = byte_bpe.read_ranks()
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(rows, ranks), ranks).collect()
    assert sorted((r.doc_id, r.text or "", bytes(r.decoded)) for r in got) == [(1, "ab c", b"ab c"), (1, "ab c", b"ab c"), (2, "", b"")]
    assert byte_bpe.encode_texts(rows.limit(0), ranks).count() == 0


def test_files_read_back_in_order(spark, scratch):
    vocabulary = token_files.read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    rows = [(i * 3 % 307, text) for i, text in enumerate(texts())]
    folder = os.path.join(scratch, "files")
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("file", F.lit("clashes"))
    index = token_files.write_token_files(documents, folder, vocabulary)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    at = 0
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (r.doc_id, r.start, r.n_tokens) == (doc_id, at, len(ids)) and np.frombuffer(r.ids, dtype="<u4").tolist() == ids
        at += len(ids)
    few = token_files.read_token_files(spark, folder, index.filter("doc_id = 6")).collect()
    assert [bytes(r.ids) for r in few] == [bytes(r.ids) for r in got if r.doc_id == 6]
