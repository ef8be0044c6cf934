"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds, for each conversation, events in sequence: a message, streamed additions to it,
an edit that replaces it, or a new generation that starts it afresh. The events of a message
are folded into its final text, messages stand in the order in which they began, and each
becomes ``<|role|>`` line feed, text, ``<|end|>`` line feed. Strings in a text that a chat
template could take for control strings get a backslash inside, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END = "<|end|>\n"
#: A character that opens or closes a control string, and what makes it one; backslashes may stand between.
CONTROL = ("<", r"(?:\||/?s>)"), (r"\[", r"/?INST\]"), (r"\|", ">")
#: Event kinds that drop what a message held before.
AFRESH = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    sites = "|".join(rf"{first}(?=\\*+{rest})" for first, rest in CONTROL)
    return F.regexp_replace(text, f"({sites})", r"$1\\")


def unescape(text: Column) -> Column:
    sites = "|".join(rf"{first}(?=\\++{rest})" for first, rest in CONTROL)
    return F.regexp_replace(text, rf"({sites})\\", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of every message, from (conv_id, message, seq, kind, role, text).

    Kinds are message, delta, edit and regenerate. A message keeps the text since it last began
    afresh, the latest role that is not null, and the place of its first event. Null texts add
    nothing. Events of one message with the same seq are taken in the order of their text.
    """
    message = Window.partitionBy("conv_id", "message")
    known = (events.select("conv_id", "message", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
             .repartition("conv_id")
             .withColumn("began", F.max(F.when(F.col("kind").isin(*AFRESH), F.col("seq"))).over(message))
             .withColumn("position", F.min("seq").over(message)))
    parts = F.array_sort(F.collect_list(F.when(F.col("began").isNull() | (F.col("seq") >= F.col("began")), F.struct("seq", "text"))))
    return known.groupBy("conv_id", "message").agg(
        F.min("position").alias("position"), F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) for every conversation.

    ``loss_spans`` are start and end, in code points of ``formatted``, of the texts of the role to learn.
    """
    head = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n"))
    before = Window.partitionBy("conv_id").orderBy("position", "message").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (messages.withColumn("head", head).withColumn("body", escape(F.col("text")))
              .withColumn("piece", F.concat("head", "body", F.lit(END)))
              .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")))
    span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    ordered = F.array_sort(F.collect_list(F.struct("start", "piece")))
    return pieces.groupBy("conv_id").agg(
        F.array_join(F.transform(ordered, lambda p: p["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned, span))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.regexp_extract(p, r"^<\|((?s:.*?))\|>\n", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|(?s:.*?)\|>\n", "")).alias("text")))


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order.

    The conversation is turned into four bytes a character once, so that every span is cut out
    without walking through what stands before it.
    """
    def cut(wide: Column, span: Column) -> Column:
        # A leading x keeps the decoder from taking a first character for a byte order mark.
        part = F.concat(F.encode(F.lit("x"), "UTF-32"),
                        wide.substr((4 * span["start"] + 1).cast("int"), (4 * (span["end"] - span["start"])).cast("int")))
        return unescape(F.substring(F.decode(part, "UTF-32"), 2, 2**31 - 1))

    return F.flatten(F.transform(F.array(F.encode(formatted, "UTF-32")), lambda wide: F.transform(spans, lambda s: cut(wide, s))))


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Rows of finished turns as events: each row is a message of its own, in the order of turn, role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text").withColumn("seq", F.row_number().over(order).cast("long"))
            .select("conv_id", F.col("seq").alias("message"), "seq", F.lit("message").alias("kind"), "role", "text"))


def digest(rendered: DataFrame) -> DataFrame:
    """Lengths and SHA-256 of what can be read back from each rendered conversation."""
    read = rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                           F.array_join(read_learned(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
