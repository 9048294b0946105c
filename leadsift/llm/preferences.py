"""Formatting preference pairs for training on chosen against rejected answers.

The turns that both conversations of a pair begin with are rendered once, as the prompt; what
follows is rendered for each side as its completion, and only the assistant's turns there are
trained on. Only DataFrame functions are used, and turns stay rows: a long conversation is
spread like any other rows and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
OPEN, CLOSE = "<|", "|>"


def rendered(role: Column, text: Column) -> Column:
    """A turn with its role marker and end marker; marker signs inside the text are taken apart."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit(OPEN), F.lit("< |"))
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE + "\n"), plain, F.lit(OPEN + "end" + CLOSE + "\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Prompt and completions of preference pairs, as segments in reading order.

    ``turns`` has pair_id, side ("chosen" or "rejected"), turn, role and text. Returns pair_id,
    part ("prompt", "chosen" or "rejected"), turn, role, segment (the rendered turn) and trained
    (whether its tokens count in training). Joining the segments of a part by turn gives its text.
    Sides that never differ give a prompt only; if one side is missing, all of the other is its
    completion. A null role reads "unknown", a null text is empty; of several rows for one
    turn of a side the least by role and text counts; rows with a null pair_id or turn or another
    side are left out.
    """
    said = F.struct(F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = (
        turns.filter(F.col("side").isin(*SIDES) & F.col("pair_id").isNotNull() & F.col("turn").isNotNull())
        .groupBy("pair_id", "turn")
        .agg(*(F.min(F.when(F.col("side") == side, said)).alias(side) for side in SIDES))
    )
    parting = both.groupBy("pair_id").agg(F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parting"))
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    parts = F.when(shared, F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(
        F.array(*(F.struct(F.lit(side).alias("part"), F.col(side).alias("said")) for side in SIDES))
    )
    return (
        both.join(parting, "pair_id")
        .select("pair_id", "turn", F.inline(parts))
        .filter(F.col("said").isNotNull())
        .select(
            "pair_id",
            "part",
            "turn",
            "said.role",
            rendered(F.col("said.role"), F.col("said.text")).alias("segment"),
            ((F.col("part") != "prompt") & (F.col("said.role") == "assistant")).alias("trained"),
        )
    )
