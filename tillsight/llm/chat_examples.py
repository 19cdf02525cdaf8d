"""Training examples from conversations, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on.  Turns are set between control
strings; where a text holds something like a control string itself, one
backslash is put into it, which reading the example back takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``, and ``<\\|`` one backslash more, so no control
    string is left in the text and nothing is lost."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def prefix_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Examples as rows of ``conv_id``, ``example`` (number of turns in it),
    ``formatted``, ``mask_start`` and ``mask_length`` (characters trained on)
    and ``is_last`` (it holds the whole conversation).

    Turns are ordered by number, then role and text; a null role or text counts
    as empty, rows without a conversation id form one conversation, repeated
    rows are repeated turns.  Where a conversation does not end with a reply,
    one more example holds all of it, with nothing to train on."""
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("body")]
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    reply = F.col("role") == "assistant"
    return (rows.withColumn("example", F.row_number().over(whole.orderBy(*order)))
            .withColumn("is_last", F.col("example") == F.count("*").over(whole))
            .withColumn("head", head).withColumn("body", escape(F.col("body")))
            .withColumn("context", F.array_join(F.collect_list(
                F.concat("head", "body", F.lit(END))).over(before), ""))
            .where(reply | F.col("is_last"))
            .select("conv_id", "example",
                    F.concat("context", "head", "body", F.lit(END)).alias("formatted"),
                    (F.length("context") + F.length("head")).alias("mask_start"),
                    F.when(reply, F.length("body")).otherwise(0).alias("mask_length"), "is_last"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read from ``formatted`` and
    the mask alone: turns, digest of all turns (role, newline, text, newline),
    and length and digest of the text that is trained on."""
    trained = unescape(F.substring("formatted", F.col("mask_start") + 1, F.col("mask_length")))
    said = F.slice(F.split("formatted", r"<\|im_end\|>\n", -1), F.lit(1), F.greatest(
        F.size(F.split("formatted", r"<\|im_end\|>\n", -1)) - 1, F.lit(0)))
    turns = F.transform(said, lambda t: F.concat(unescape(F.substring(t, len(START) + 1, 2**31 - 1)), F.lit("\n")))
    per_example = examples.select(
        "conv_id", "example", trained.alias("trained"), F.length("formatted").alias("chars"),
        F.when(F.col("is_last"), F.size(said)).alias("n"),
        F.when(F.col("is_last"), F.sha2(F.array_join(turns, ""), 256)).alias("turns"))
    in_order = F.array_sort(F.collect_list(F.struct("example", "trained")))
    loss = F.array_join(F.transform(in_order, lambda e: e["trained"]), "")
    return (per_example.groupBy("conv_id")
            .agg(F.max("n").cast("long").alias("n_turns"), F.max("turns").alias("turns_sha256"),
                 loss.alias("loss"), F.sum("chars").alias("formatted_chars"),
                 F.count("*").alias("n_examples"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples"))
