"""Personal data in texts: known forms by pattern, others by the contexts that known ones bootstrap.

What the patterns find are seeds. A context is the word before an identifier-like
token, together with the token's shape. Contexts and tokens form a graph: a
context is trusted as far as its tokens are known identifiers, and a token as
far as its best context is trusted. After a few rounds, trusted contexts give
identifiers that no pattern knows.

Everything runs on built-in functions. The patterns never try a place twice, so
very long texts take time in proportion to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.llm.frames import stored

#: Patterns by kind, in the order in which spans that start together are listed.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9])++",
}
CONTEXT = "context"
#: Place of identifier-like tokens, and of those that their context gives away, after the patterns.
TOKENS = len(PATTERNS)
#: Part of a number written in groups. Ten digits or more stand for themselves; words, addresses and decimals aren't parts.
_GROUP = r"(?![0-9]{10})[0-9][0-9()-]*+(?![\p{L}@]|\.[0-9])"
#: Words with a digit or an at sign; a phone number, or any number written in groups, is one with its spaces.
IDENTIFIER_LIKE = rf"(?<!\S)[^\s0-9@]*+(?:(?<=\+)[0-9](?:[\x20().-]*+[0-9])++|{_GROUP}(?:\x20[\x20()-]*+{_GROUP})++|[0-9@])\S*+"
#: Start of a grouped number's shape that is a country code; people leave it out.
COUNTRY_CODE = r"^\+9[\x20.-]*+(?=[(9])"
#: Known identifiers that a context needs, and the least share of them among its tokens.
LEAST_SUPPORT, LEAST_TRUST = 5, 0.9
ROUNDS = 3


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, place: int, pattern: str) -> Column:
    """All matches of a pattern: ``found``, the length of the ``gap`` since the last one, and the end of the text ``before``."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def describe(f: Column, b: Column) -> Column:
        return F.struct(F.lit(place).alias("place"), f.alias("found"), F.length(b).alias("gap"), F.substring(b, -64, 64).alias("before"))

    # The text after the last match has none of its own.
    return F.filter(F.zip_with(found, between, describe), lambda m: m["found"].isNotNull())


def _located(matches: DataFrame) -> DataFrame:
    """Valid known spans, and tokens with contexts, of all texts (row, matches): row, place, start and end.

    Tokens have place TOKENS and tell whether a known span lies in them (``seed``). One
    row for each match and running sums per text keep the work in proportion to the matches.
    """
    each = matches.select("row", F.posexplode("matches").alias("nth", "m")).select("row", "nth", "m.*").repartition("row")
    upto = Window.partitionBy("row", "place").orderBy("nth")
    each = each.withColumn("end", F.sum(F.col("gap") + F.length("found")).over(upto).cast("int"))
    each = each.withColumn("start", F.col("end") - F.length("found"))
    valid = F.lit(True)
    for place, kind in enumerate(PATTERNS):
        valid = F.when(F.col("place") == place, _valid(kind, F.col("found"))).otherwise(valid)
    # By the ends of tokens and the starts of known spans: a span lies in a token if, of the
    # spans that start before the token's end, one ends after its start.
    is_token = F.col("place") == TOKENS
    before = Window.partitionBy("row").orderBy(F.when(is_token, F.col("end")).otherwise(F.col("start")), ~is_token).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(~is_token, F.col("end"))).over(before)
    word = F.lower(F.regexp_extract("before", r"(\S+)\s*$", 1))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("found", r"\p{L}+", "a"), "[0-9]+", "9"), COUNTRY_CODE, "")
    return each.filter(valid).select(
        "row",
        "place",
        "start",
        "end",
        F.when(is_token, F.xxhash64("found")).alias("token"),
        F.when(is_token & (word != ""), F.xxhash64(word, shape)).alias("context"),
        F.coalesce(reached > F.col("start"), F.lit(False)).alias("seed"),
    )


def trusted_contexts(tokens: DataFrame) -> DataFrame:
    """Contexts to rely on, from all occurrences (context, token, seed) of tokens with one."""
    edges = stored(tokens.groupBy("context", "token").agg(F.max("seed").alias("seed")), "private-contexts")
    trust = None
    for _ in range(ROUNDS):
        known = F.when(F.col("seed"), 1.0)
        if trust is None:
            scored = edges.withColumn("score", known.otherwise(0.0))
        else:
            best = edges.join(trust, "context").groupBy("token").agg(F.max("trust").alias("best"))
            scored = edges.join(best, "token", "left").withColumn("score", known.otherwise(F.coalesce("best", F.lit(0.0))))
        trust = stored(
            scored.groupBy("context").agg(F.sum("score").alias("support"), F.avg("score").alias("trust")).filter((F.col("support") >= LEAST_SUPPORT) & (F.col("trust") >= LEAST_TRUST)).select("context", "trust"),
            "private-trust",
        )
    return trust.select("context")


def find_private_data(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id and ``private``, an array of (kind, start, end).

    Spans are in characters, the end exclusive, ordered by start, then by kind as
    in PATTERNS; those found by context come last. What the patterns find always
    stays. A null or empty text has no spans; repeated rows each get a row. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    forms = [*PATTERNS.values(), IDENTIFIER_LIKE]
    read = documents.select("doc_id", F.flatten(F.array(*[_matches(text, place, form) for place, form in enumerate(forms)])).alias("matches"))
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "private-matches")
    located = stored(_located(read), "private-located")
    known, tokens = located.filter(F.col("place") < TOKENS), located.filter("context is not null")
    fresh = tokens.filter("NOT seed").join(trusted_contexts(tokens), "context")
    span = F.struct("start", "place", "end")
    spans = known.select("row", span.alias("span")).unionByName(fresh.select("row", span.alias("span"))).groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    kinds = F.array(*map(F.lit, [*PATTERNS, CONTEXT]))
    named = F.transform("spans", lambda s: F.struct(F.get(kinds, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.select("doc_id", "row").join(spans, "row", "left").select("doc_id", F.coalesce(named, F.array().cast("array<struct<kind: string, start: int, end: int>>")).alias("private"))
