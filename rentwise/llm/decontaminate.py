"""Documents that repeat passages of a benchmark, found by winnowed fingerprints.

Of the hashes of every few neighbouring words, winnowing keeps the least one in
each sliding window. Two texts that share enough words in a row then always keep
a common fingerprint. Texts are cut into words and fingerprinted where they lie;
only fingerprints that the benchmark has as well lead back to a text, where each
hit is extended to the benchmark passages around it and compared word by word.

Everything runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.frames import stored

#: So many item words in a row are a passage; a shorter item is one passage.
PASSAGE_WORDS = 13
#: Words in a hashed gram. Shorter passages get shorter grams.
GRAM_WORDS = 5
#: One hit word in so many makes a document contaminated.
CLEAN_SHARE = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Digits, letters and characters beyond ASCII between other characters; null text has none."""
    pieces = F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS)
    # Only the outer pieces can be empty.
    return let(
        pieces,
        lambda p: let(F.when(p[0] == "", 1).otherwise(0), lambda skip: F.slice(p, skip + 1, F.size(p) - skip - F.when((F.size(p) > skip) & (F.element_at(p, -1) == ""), 1).otherwise(0))),
    )


def exact_words(text: Column) -> Column:
    """Words with A to Z in lower case and all else as it is."""
    return _words(F.translate(text, _UPPER, _LOWER))


def _grams(words: Column, passage: int) -> Column:
    """Hash of each gram, in order; the passage length is part of it."""
    size = gram_words(passage)
    return F.when(
        F.size(words) >= size,
        F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.lit(passage), F.slice(words, i, size))),
    ).otherwise(F.array().cast("array<bigint>"))


def gram_words(passage: int) -> int:
    """Words in a gram for passages of a length."""
    return min(GRAM_WORDS, (passage + 1) // 2)


def winnow(words: Column, passage: int) -> Column:
    """Least gram hash of each window, without repeats. Texts that share ``passage`` words in a row share one."""
    window = passage - gram_words(passage) + 1
    return let(
        _grams(words, passage),
        lambda grams: F.array_distinct(
            F.when(
                F.size(grams) > window,
                F.transform(F.sequence(F.lit(1), F.size(grams) - window + 1), lambda i: F.array_min(F.slice(grams, i, window))),
            ).otherwise(F.when(F.size(grams) > 0, F.array(F.array_min(grams))).otherwise(grams))
        ),
    )


def _loose_words(text: Column) -> Column:
    """Words in upper case throughout, which is quicker. Equal exact words are equal here too."""
    return _words(F.upper(text))


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Each item's passages (item_id, passage, n), its words joined by spaces; items without words have none."""
    cut = benchmark.select("item_id", exact_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(PASSAGE_WORDS))
    passages = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: F.array_join(F.slice("words", i, length), " "))
    return cut.select("item_id", length.alias("n"), F.explode(passages).alias("passage")).distinct()


def _overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The result of find_overlaps with a key of each text."""
    passages = stored(benchmark_passages(benchmark), "benchmark-passages")
    # At most as many lengths as a passage has words.
    lengths = sorted(row.n for row in passages.select("n").distinct().collect())
    texts = documents.select("doc_id", "text", F.md5("text").alias("text_key"))
    if not lengths:
        hits = passages.sparkSession.createDataFrame([], "text_key string, n_hit long, items array<string>")
    else:
        hits = _passage_hits(texts, passages, lengths)
    counted = texts.select("doc_id", "text_key", F.size(_loose_words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, "text_key", "left").select(
        "text_key",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (CLEAN_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with its overlap with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any benchmark passage), items
    (ids of the items with such passages, sorted as text) and contaminated (at
    least one hit word in CLEAN_SHARE words). A null text has no words; a null
    item_id is in no list, but its words count as hit. Repeated rows each get a
    row. With an empty benchmark nothing is hit. Other columns are ignored.
    """
    return _overlaps(documents, benchmark).drop("text_key")


def _passage_hits(texts: DataFrame, passages: DataFrame, lengths: list[int]) -> DataFrame:
    """Hit words and items of each text that has any."""
    fingerprints = stored(
        passages.select(F.explode(F.concat(*[F.when(F.col("n") == n, winnow(_loose_words(F.col("passage")), n)).otherwise(F.array().cast("array<bigint>")) for n in lengths])).alias("gram")).distinct(),
        "benchmark-fingerprints",
    )
    kept = let(_loose_words(F.col("text")), lambda words: F.concat(*[winnow(words, n) for n in lengths]))
    found = texts.select("text_key", F.explode(kept).alias("gram")).join(fingerprints, "gram").groupBy("text_key").agg(F.collect_set("gram").alias("found"))

    def runs(words: Column, passage: int) -> Column:
        """Runs of words that hold a found gram and are as long as the passage, with their places."""
        reach = passage - gram_words(passage)
        grams = _grams(words["loose"], passage)
        places = let(grams, lambda g: F.filter(F.sequence(F.lit(1), F.greatest(F.size(g), F.lit(1))), lambda i: F.array_contains(F.col("found"), F.get(g, i - 1))))
        starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.sequence(F.greatest(i - reach, F.lit(1)), i))))
        fitting = F.filter(starts, lambda i: i + passage - 1 <= F.size(words["loose"]))
        return F.transform(fitting, lambda i: F.struct(i.alias("start"), F.lit(passage).alias("n"), F.array_join(F.slice(words["exact"], i, passage), " ").alias("passage")))

    again = texts.select("text_key", "text").join(found, "text_key")
    both = F.struct(_loose_words(F.col("text")).alias("loose"), exact_words(F.col("text")).alias("exact"))
    cut = let(both, lambda words: F.concat(*[runs(words, n) for n in lengths]))
    hits = again.select("text_key", F.explode(cut).alias("run")).select("text_key", "run.*").join(passages, ["passage", "n"])
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "n")), lambda run: F.sequence(run["start"], run["start"] + run["n"] - 1))))
    return hits.groupBy("text_key").agg(F.size(covered).cast("long").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that repeat the benchmark; all their columns and repeated rows stay."""
    found = _overlaps(documents, benchmark).filter("contaminated").select(F.col("text_key").alias("found_key")).distinct()
    return documents.join(found, F.md5("text") == F.col("found_key"), "left_anti")
