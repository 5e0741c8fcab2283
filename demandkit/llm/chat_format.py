"""Conversations formatted as training texts, with typed content parts.

A turn's content is a list of parts: text, or an image, audio clip or document attached
by reference. A visitor goes over the parts in order. It writes text escaped, writes a
numbered placeholder for each attachment, records the reference, and adds up the tokens
that the placeholders will expand to. Text can never be taken for a control string: its
angle brackets are escaped, and reading a formatted text back gives the same turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
#: Tokens for each unit of an attachment: an image tile, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}
#: Escape sequences, in the order in which they are applied.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
PART = "struct<kind: string, text: string, uri: string, units: long>"


def escape(text: Column) -> Column:
    """The text without angle brackets, reversibly; empty for null."""
    text = F.coalesce(text, F.lit(""))
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    """The text that escape was given."""
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """Content that is a single text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("long").alias("units")))


def _is_attached(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) != "text"


def _visit(parts: Column, before: Column) -> tuple[Column, Column]:
    """The parts as escaped text with placeholders numbered from before + 1, and the attachments."""
    flags = F.transform(parts, lambda p: _is_attached(p).cast("int"))
    number = lambda i: before + F.aggregate(F.slice(flags, F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, x: a + x)
    written = F.transform(parts, lambda p, i: F.when(
        _is_attached(p), F.concat(F.lit("<"), escape(p["kind"]), F.lit(" "), number(i).cast("string"), F.lit(">")))
        .otherwise(escape(p["text"])))
    rate = F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))
    recorded = F.transform(parts, lambda p, i: F.when(_is_attached(p), F.struct(
        number(i).alias("number"), p["kind"].alias("kind"), p["uri"].alias("uri"),
        (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.try_element_at(rate, p["kind"]), F.lit(0))).alias("tokens"))))
    return F.array_join(written, ""), F.filter(recorded, lambda r: r.isNotNull())


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each conv_id: formatted, loss_spans, attachments and attachment_tokens.

    turns has conv_id, turn, role and parts (an array of PART). Turns are ordered by
    `turn`, ties by role and content; repeated rows are turns of their own. A null role
    or text counts as empty, null parts as no content, and null conv_ids form one
    conversation. loss_spans holds start and length, in characters of `formatted`, of
    each turn's content that trained_role wrote. Unknown kinds of attachment keep their
    reference and expand to no tokens.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    attached = F.size(F.filter(parts, _is_attached))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = turns.select("conv_id", "turn", "role", parts.alias("parts")).withColumns({
        "n": F.row_number().over(order), "before": F.coalesce(F.sum(attached).over(earlier), F.lit(0))})
    content, attachments = _visit(F.col("parts"), F.col("before"))
    head = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    written = before.select("conv_id", "n", (F.col("role") == trained_role).alias("trained"),
                            head.alias("head"), content.alias("content"), attachments.alias("attachments"))
    size = F.length("head") + F.length("content") + len(END)
    by_n = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("start", F.coalesce(F.sum(size).over(by_n), F.lit(0)) + F.length("head"))
    turn = F.struct("n", F.concat("head", "content", F.lit(END)).alias("text"), "attachments")
    span = F.when(F.col("trained"), F.struct(F.col("start"), F.length("content").cast("long").alias("length")))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"),
                                          F.sort_array(F.collect_list(span)).alias("loss_spans"))
    found = F.flatten("turns.attachments")
    return chats.select(
        "conv_id", F.array_join("turns.text", "").alias("formatted"), "loss_spans", found.alias("attachments"),
        F.aggregate(found, F.lit(0).cast("long"), lambda a, x: a + x["tokens"]).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as structs of role and text; placeholders stay as they are."""
    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^<turn [^>]*>(.*)$", 1)).alias("text")))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text messages (conv_id, turn, role, text) and describe what the formatted texts hold."""
    chats = format_chats(messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = read_turns(F.col("formatted"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    trained = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    return chats.select("conv_id", turns.alias("turns"), trained.alias("trained"), F.length("formatted").alias("size")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"))
