"""Turns a raw document table into token ids, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. It is written
as Parquet and read again before the next one, so a stage starts from files and
a lost executor costs no earlier work. All stages but the last keep the columns
of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm import byte_bpe, decontaminate, language, near_copies, secret_scan
from rentwise.llm.frames import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go. The model learns from the labels in ``lang``; without any, all texts with a letter stay."""
    model = language.train(docs)
    if not model.members:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.predict(docs, model).filter(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without near copies all stay."""
    return near_copies.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with each secret in a text replaced by a mark and ``n_chars`` counted again."""
    models = secret_scan.MarkovRatio(*secret_scan.labelled_samples(docs))
    return secret_scan.redact_secrets(docs, models).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, token_ids and n_tokens."""
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"), byte_bpe.read_ranks())
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("benchmark", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
