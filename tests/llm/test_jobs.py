"""What the document queries return, column by column, against plain versions. Personal data and secrets are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import test_decontaminate
import test_long_repeats
import test_near_copies
import test_private_data
from tokenizers import Tokenizer

from rentwise.llm import byte_bpe, jobs, secret_scan, token_files


def digest(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """(folder, texts by doc_id, benchmark items): prose with copies, shared passages and odd rows."""
    rng = random.Random(6)
    words = ["the", "House", "near", "a", "river", "Was", "sold", "for", "much", "more", "than", "we", "thought,", "été", "10.0.0.1", "x@y.com", "+49 30 1234567"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))
    items = [(i, prose(20)) for i in range(6)] + [(6, None), (7, "much more")]
    texts = [None, "", " ", "4111 1111 1111 1111", "password = abcdef12", "AKIA" + "Z" * 20] + [prose(rng.randrange(5, 200)) for _ in range(40)]
    texts += [texts[10], texts[11] + " end", texts[12] + " " + items[1][1], items[2][1], prose(30) + texts[13][-600:]]
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(3 * i, text, "en" if i % 3 else None, "made up", None) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder, {row[0]: row[1] for row in rows}, items


def by_id(frame, *columns):
    rows = frame.collect()
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def counted(spans, kinds):
    """Counts by kind and digest of (kind, start, end) in order."""
    return *[sum(s[0] == kind for s in spans) for kind in kinds], digest(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))


def test_spans(spark, documents):
    folder, texts, _ = documents
    kinds = ["email", "ip", "card", "phone"]
    found = by_id(jobs.find_private_data(spark, folder), *[f"n_{k}" for k in kinds], "base_sha256")
    assert found == {i: counted(test_private_data.expected(text), kinds) for i, text in texts.items()}
    kinds = secret_scan.PATTERN_KINDS
    found = by_id(jobs.scan_secrets(spark, folder), *[f"n_{k}" for k in kinds], "base_sha256")
    assert found == {i: counted(secret_scan.find_spans(text or ""), kinds) for i, text in texts.items()}


def test_copies_and_overlaps(spark, documents):
    folder, texts, items = documents
    found = by_id(jobs.group_near_copies(spark, folder), "n_shingles", "component_id", "kept")
    assert found == {i: (n, least, i == least) for i, n, least in test_near_copies.expected(list(texts.items()))}
    found = by_id(jobs.find_benchmark_overlaps(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    for i, text in texts.items():
        n_words, n_hit, hit_items, contaminated = test_decontaminate.expected(text, items)
        assert found[i] == (n_words, n_hit, len(hit_items), digest(",".join(hit_items)), contaminated)
    found = by_id(jobs.remove_long_repeats(spark, folder), "n_bytes", "n_removed", "kept_sha256")
    assert found == {i: (n, gone, digest(kept)) for i, (n, gone, kept) in zip(texts, test_long_repeats.expected(list(texts.values())), strict=True)}


def test_token_ids(spark, documents):
    folder, texts, _ = documents
    library = byte_bpe.TreeCodec(byte_bpe.read_ranks()).encoding
    found = by_id(jobs.encode_bytes(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256")
    ids = {i: library.encode_ordinary(text or "") for i, text in texts.items()}
    assert found == {i: (len(ids[i]), digest(",".join(map(str, ids[i]))), digest(text or "")) for i, text in texts.items()}
    plain, start, expected = Tokenizer.from_str(token_files.read_vocabulary()), 0, {}
    plain.encode_special_tokens = True
    for i, text in sorted(texts.items()):
        own = np.array([*plain.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], dtype="<u4")
        expected[i] = (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert by_id(jobs.write_token_ids(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_empty_tables(spark, tmp_path):
    """Without documents every document query returns its columns and no row."""
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    document_jobs = [
        jobs.find_private_data,
        jobs.group_near_copies,
        jobs.find_benchmark_overlaps,
        jobs.scan_secrets,
        jobs.encode_bytes,
        jobs.remove_long_repeats,
        jobs.identify_languages,
        jobs.write_token_ids,
    ]
    for job in document_jobs:
        found = job(spark, str(tmp_path))
        assert found.columns[0] == "doc_id" and found.collect() == [], job.__name__
