"""Chat formatting: conversations become training texts with a loss mask.

Template of one message, with the texts of adjacent turns of one role merged into it:

    <turn>assistant<text>first text<part>second text</turn>

The four control strings cannot occur inside a role or text: a backslash there is doubled, and a control string gets a
backslash after its ``<``.  ``read_turns`` undoes both, so every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<turn>", "<text>", "<part>", "</turn>"
CONTROL = r"<(/turn|turn|text|part)>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"<\\$1>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments`` with their loss flag.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are put in order of turn, then role,
    then text, nulls first; a null role or text counts as empty, and repeated rows stay.  The segments joined give
    ``formatted``; ``loss`` is true on exactly the texts of ``trained_role``, never on control strings.

    Texts are escaped before the shuffle, so that only joining strings is left for the task that holds a conversation.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("row"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Where a message starts: at the first turn and wherever the role changes.
    starts = F.filter(F.sequence(F.lit(0), F.size("rows") - 1), lambda i: (i == 0) | (
        F.get("rows", i)["role"] != F.get("rows", i - 1)["role"]))
    located = ordered.withColumn("starts", starts)
    messages = F.transform("starts", lambda start, k: F.slice(
        "rows", start + 1, F.coalesce(F.get("starts", k + 1), F.size("rows")) - start))

    def segment(text, loss) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def message_segments(message: Column) -> Column:
        role = F.get(message, F.lit(0))["role"]
        texts = F.flatten(F.transform(message, lambda row, i: F.array(
            segment(F.when(i == 0, F.concat(F.lit(TURN), role, F.lit(TEXT))).otherwise(PART), F.lit(False)),
            segment(row["text"], role == escape(F.lit(trained_role))))))
        return F.concat(texts, F.array(segment(F.lit(END), F.lit(False))))

    merged = located.select("conv_id", messages.alias("messages"))
    segments = merged.select("conv_id", F.flatten(F.transform("messages", message_segments)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text), unescaped."""
    def parts_of(message: Column) -> Column:
        role = F.substring_index(F.substring(message, len(TURN) + 1, 2**31 - 1), TEXT, 1)
        texts = F.split(F.substring(message, F.length(role) + len(TURN + TEXT) + 1, F.lit(2**31 - 1)), PART)
        return F.struct(unescape(role).alias("role"), texts.alias("texts"))

    def turns_of(message: Column) -> Column:
        return F.transform(message["texts"], lambda text: F.struct(message["role"].alias("role"), unescape(text).alias("text")))

    # The role is taken once from each message, not again for each of its texts.
    messages = F.split(formatted, END)
    return F.flatten(F.transform(F.transform(F.slice(messages, 1, F.size(messages) - 1), parts_of), turns_of))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and SHA-256 digests per conversation.

    A digest of all turns and one of the trained text show that nothing was lost, added or reordered.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("segments")).alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/conversations.parquet")
