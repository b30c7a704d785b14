r"""Formatting chat logs as training text with a loss mask.

A log is a table of events. Events of one message are folded in order: a ``delta`` (or an event without a kind) adds its text, an
``edit`` replaces the text so far, a ``regenerate`` discards it and starts anew. A conversation's messages follow each other by
their first event and are rendered as::

    <turn>role
    text
    </turn>

The strings ``<turn>`` and ``</turn>`` inside a text get a backslash in front, in addition to those they have, so
:func:`read_turns` gives back every text as it was. ``loss_spans`` marks the assistant's texts in the result.

Everything is partitioned by conversation once. One formatted conversation is one value, so a conversation must fit in a task;
nothing else gathers there.

Rows: a null text is empty, a null role is an empty role, null conversation ids form one conversation. Events
with equal order go by role, then text; those without come last. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(</?turn>)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*</?turn>)", "$1")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(
    events: DataFrame,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    message_col: str | None = None,
    kind_col: str | None = None,
) -> DataFrame:
    """Final messages: ``conversation``, ``position``, ``role``, ``text``. Without ``message_col`` each event is a message."""
    rows = events.select(
        F.col(conversation_col).alias("conversation"),
        F.col(order_col).alias("order"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        (F.col(message_col) if message_col else F.lit(None)).alias("message"),
        (F.col(kind_col) if kind_col else F.lit(None).cast("string")).alias("kind"),
    )
    in_order = Window.partitionBy("conversation").orderBy(F.col("order").asc_nulls_last(), "role", "text")
    rows = rows.withColumn("at", F.row_number().over(in_order))
    if message_col is None:
        rows = rows.withColumn("message", F.col("at"))
    fresh = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("at")))
    folded = rows.groupBy("conversation", "message").agg(
        F.min("at").alias("position"), F.min_by("role", "at").alias("role"), fresh.alias("fresh"), F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts")
    )
    live = F.filter("parts", lambda p: p["at"] >= F.coalesce(F.col("fresh"), F.lit(0)))
    return folded.select("conversation", "position", "role", F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text"))


def format_conversations(events: DataFrame, **columns: str) -> DataFrame:
    """``conversation``, ``formatted`` and ``loss_spans``: start (from 0) and length, in characters, of each text to learn from.

    ``columns`` are those of :func:`fold_events`.
    """
    turns = fold_events(events, **columns).select(
        "conversation", "position", "role", F.concat(F.lit("<turn>"), _escape_role(F.col("role")), F.lit("\n")).alias("head"), escape(F.col("text")).alias("body")
    )
    turns = turns.withColumn("piece", F.concat("head", "body", F.lit("\n</turn>\n")))
    before = Window.partitionBy("conversation").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    whole = turns.withColumn("span", span).groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("position", "piece", "span"))).alias("turns"))
    spans = F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
    return whole.select("conversation", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, "\n</turn>\n"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            _unescape_role(F.substring_index(F.substring(p, 7, 2**31 - 1), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(events: DataFrame, **columns: str) -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests to compare with its source."""
    whole = format_conversations(events, **columns)
    read = whole.select(
        "conversation", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
