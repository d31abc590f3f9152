"""Conversations of typed content parts as training text, with attachments and a loss mask.

A message is a list of parts: text, image, audio or document. Parts are visited
in order: text is escaped, any other part becomes a run of placeholders, one for
each token that it takes up, and its reference goes on the conversation's list
of attachments. The template puts ``<|im_start|>role`` and a line break before a
message, ``<|im_end|>`` and a line break after it.

Escaping is reversible: a backslash is doubled and ``<`` becomes ``\\l``, so no
text can hold a control string, whole or joined from neighbouring parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
TEXT = "text"
#: Type of a message's content.
PARTS = "array<struct<kind: string, text: string, ref: string, n_tokens: int>>"


def escape(text: Column) -> Column:
    """The text without control strings or line breaks that could end a role."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    pieces = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(pieces, lambda x: F.replace(F.replace(x, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n"))), "\\")


def text_part(text: Column) -> Column:
    """Content with the text as its only part."""
    part = F.struct(F.lit(TEXT).alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("n_tokens"))
    return F.array(part).cast(PARTS)


def _visit(part: Column) -> Column:
    """A part as it stands in the message: its text, or its placeholders."""
    placeholder = F.concat(F.lit("<|"), F.regexp_replace(F.coalesce(part["kind"], F.lit("part")), "[^a-z]", ""), F.lit("|>"))
    return F.when(part["kind"] == TEXT, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.repeat(placeholder, F.greatest(F.coalesce(part["n_tokens"], F.lit(1)), F.lit(1)))
    )


def format_conversations(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its text, the spans to learn from and its attachments.

    ``messages`` has conv_id, turn, role and content (see PARTS); other columns
    are ignored. Messages are ordered by turn, null first, then by role and
    content; repeated rows stay. A null role, text or content counts as empty; a
    part of unknown kind gets a placeholder, and one without a token count takes
    one token.

    Returns conv_id, formatted, loss_spans (start and length in characters of
    each message of ``learn_role``) and attachments (kind, ref, n_tokens, start
    of the message).
    """
    content = F.coalesce("content", F.array().cast(PARTS))
    body = F.array_join(F.transform(content, _visit), "")
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n"))
    others = F.filter(content, lambda part: ~part["kind"].eqNullSafe(F.lit(TEXT)))
    pieces = messages.select(
        "conv_id", "turn", "role", body.alias("body"), F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"), others.alias("others")
    )
    length = F.length("head") + F.length("body") + len(TURN_END)
    # Offsets come from a running sum, so that a conversation of very many turns costs no more for each.
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    placed = pieces.withColumn("place", F.row_number().over(order)).withColumn(
        "start", F.sum(length.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length
    )
    spans = F.when(F.col("role") == learn_role, F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    attached = F.transform("others", lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"), part["n_tokens"].alias("n_tokens"), F.col("start").alias("start")))
    turns = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(TURN_END)).alias("piece"), spans.alias("span"), attached.alias("attached")))).alias("turns")
    )
    return turns.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda span: span.isNotNull()).alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs; placeholders stay as they are."""
    # Nothing stands before the first mark.
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, place: place > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(TURN_END))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return F.array_join(
        F.transform(loss_spans, lambda span: unescape(F.substring(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), ""
    )
