"""The corpus queries: each reads its tables from a data folder, applies one operator and returns its results.

Each function takes (spark, data_dir). Texts, spans and files stay with the
operators; what is returned per document are counts and digests.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentwise.llm import (
    byte_bpe,
    clusters,
    decontaminate,
    exact_search,
    hard_negatives,
    language,
    long_repeats,
    near_copies,
    neighbours,
    private_data,
    secret_scan,
    token_files,
)
from rentwise.llm.frames import read_table, with_text_columns
from rentwise.llm.whole_vectors import whole_vectors
from rentwise.session import new_run_dir


def join_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_digest(frame: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Per document: spans of each pattern kind counted, a digest of those spans, and all spans as text."""
    found = F.col(spans)

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Found by pattern: their kinds are the listed ones and they aren't marked as learned.
    base = F.filter(found, lambda s: s["kind"].isin(kinds))
    return frame.select("doc_id", *map(count, kinds), F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(found).alias("spans"))


def encode_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, counted and digested, with a digest of what they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written to seekable files and read back: place, count and checksum."""
    folder = os.path.join(new_run_dir(spark, "token-ids"), "files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, token_files.read_vocabulary())
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that a quarter of the documents had no part in."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents, ~held_out)
    return language.predict(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    models = secret_scan.MarkovRatio(*secret_scan.labelled_samples(documents))
    return span_digest(secret_scan.find_secrets(documents, models), "secrets", secret_scan.PATTERN_KINDS)


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, with the items that they come from."""
    found = decontaminate.find_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether the document is the one to keep."""
    return near_copies.find_near_copies(read_table(spark, data_dir, "documents"))


def remove_long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in long strings found elsewhere too, and a digest of the others."""
    cleaned = long_repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by id."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, their digest and all spans."""
    return span_digest(private_data.find_private_data(read_table(spark, data_dir, "documents")), "private", list(private_data.PATTERNS))


def find_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector by id and each of its 5 positives, the 3 hardest vectors of other labels.

    Labels of ids divisible by 7 move on by one.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings").withColumn("label", label), 256, "label")
    return hard_negatives.mine_negatives(vectors, "vec_id % 50 = 0")


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector of 64 components, with squared distances summed by cluster and over all."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), 64).filter(F.size("vector") == 64)
    assigned, centroids = clusters.cluster_vectors(vectors)
    # One row for each centroid.
    sums = {row.cluster: row.total for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    rows = [(k, sums.get(k, 0), sum(sums.values()), digest) for k, digest in enumerate(digests)]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def search_exactly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring other vectors of every twentieth one by id."""
    return exact_search.top_scores(whole_vectors(read_table(spark, data_dir, "embeddings"), 64), "vec_id % 20 = 0")
