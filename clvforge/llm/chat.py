"""Conversations as training examples: one per assistant turn, with all earlier turns as context.

``render`` writes every turn as ``<|role|>text<|end|>``, with its place in the
rendered conversation.  The example of an assistant turn is the conversation up
to the end of that turn, and only the reply's own text is trained on.  ``expand``
builds the full text of each example, and ``read_examples`` tells what a
reader finds in them.

Strings that could pass for control marks inside a text are escaped with a
backslash after their first character, and backslashes are doubled, so
``unescape`` restores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
TRAINED_ROLE = "assistant"

# Openings of this template's marks and the control strings of common chat templates.
CONTROL = r"(<|\[|\|)(\||/?s>|/?INST\]|>|/?SYS>)"
TURN = r"(?s)<\|(.*?)\|>(.*?)<\|end\|>"
# Characters of examples handed on at a time.
BATCH_CHARS = 8_000_000


def escape(text: Column) -> Column:
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    # twice, since a mark may start with the last character of the one before
    once = F.regexp_replace(doubled, CONTROL, r"$1\\$2")
    return F.regexp_replace(once, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(conversations: DataFrame) -> DataFrame:
    """One row per turn (conv_id, turn, role, text): its rendered text and its place.

    Returns conv_id, turn_no (from 0), role, rendered, start, end, and for an
    assistant turn example (from 0), loss_start and loss_end, all in characters
    of the rendered conversation.  Turns are ordered by turn, then role and
    text; repeated rows stay.  A null role or text counts as empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    opening = F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>"))
    parts = rows.withColumns({"opening": F.length(opening), "rendered": F.concat(opening, escape(F.col("text")), F.lit(END))})
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trained = F.col("role") == TRAINED_ROLE
    placed = parts.select(
        "conv_id", (F.row_number().over(order) - 1).alias("turn_no"), "role", "rendered", "opening",
        F.sum(F.length("rendered").cast("long")).over(so_far).alias("end"),
        (F.sum(trained.cast("int")).over(so_far) - 1).alias("example"),
    )
    start = F.col("end") - F.length("rendered")
    return placed.select(
        "conv_id", "turn_no", "role", "rendered", start.alias("start"), "end",
        F.when(trained, F.col("example")).alias("example"),
        F.when(trained, start + F.col("opening")).alias("loss_start"),
        F.when(trained, F.col("end") - len(END)).alias("loss_end"),
    )


def turn_text(role: Column, rendered: Column, start: Column, loss_start: Column) -> Column:
    """The original text of a rendered turn."""
    opening = F.coalesce(loss_start - start, F.length(escape(role)) + 4).cast("int")
    return unescape(F.substring(rendered, opening + 1, F.length(rendered) - opening - len(END)))


def expand(turns: DataFrame, unanswered: bool = False) -> DataFrame:
    """The full text of every example of ``render``: conv_id, example, text, loss_start, loss_end, complete.

    ``complete`` marks the one that holds its whole conversation.
    With ``unanswered``, a conversation that doesn't end with a reply has one
    more row: its whole text, of which nothing is trained on.  Rows of a
    conversation stream through one task in order; only the text so far and a
    bounded batch of examples are held.
    """
    columns = ["conv_id", "example", "text", "loss_start", "loss_end", "complete"]

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text, found, held = "", [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                text = text + row.rendered if row.turn_no else row.rendered
                if row.example >= 0:
                    found.append((row.conv_id, row.example, text, row.loss_start, row.loss_end, row.complete))
                    held += len(text)
                if held > BATCH_CHARS:
                    yield pd.DataFrame(found, columns=columns)
                    found, held = [], 0
        yield pd.DataFrame(found, columns=columns)

    order = Window.partitionBy("conv_id").orderBy("turn_no")
    placed = turns.withColumns({"complete": F.lead("turn_no").over(order).isNull(), "replies": F.count("example").over(order).cast("int")})
    example = F.coalesce("example", F.when(F.col("complete") & F.lit(unanswered), F.col("replies")), F.lit(-1))
    loss = [F.coalesce(c, F.lit(-1)).alias(c) for c in ("loss_start", "loss_end")]
    rows = placed.select("conv_id", "turn_no", "rendered", example.alias("example"), *loss, "complete")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    grown = ordered.mapInPandas(grow, "conv_id long, example int, text string, loss_start long, loss_end long, complete boolean")
    return grown.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in ("loss_start", "loss_end")})


def read_examples(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation (``expand`` with ``unanswered``) say when they are read.

    Per conversation: its turns and their digest, the characters under the loss
    mask and their digest, the size of its text, and the number of replies.
    """
    reply = unescape(F.substring("text", (F.col("loss_start") + 1).cast("int"), (F.col("loss_end") - F.col("loss_start")).cast("int")))
    digest = F.sha2(unescape(F.regexp_replace("text", TURN, "$1\n$2\n")).cast("binary"), 256)
    whole = F.struct(F.length("text").cast("long").alias("chars"), F.regexp_count("text", F.lit(TURN)).cast("long").alias("turns"), digest.alias("sha256"))
    told = examples.select("conv_id", F.when(F.col("complete"), whole).alias("whole"), F.when(F.col("loss_start").isNotNull(), F.struct("example", reply.alias("reply"))).alias("reply"))
    per = told.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.count("reply").alias("n_examples"),
        F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r.reply), "").alias("loss"),
    )
    return per.select(
        "conv_id", F.col("whole.turns").alias("n_turns"), F.col("whole.sha256").alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), F.col("whole.chars").alias("formatted_chars"), "n_examples",
    )
