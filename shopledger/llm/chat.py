"""Logged conversations as training texts, each without its earlier snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def render_turn(role: Column, text: Column, template: str = TURN) -> Column:
    """One turn in a chat template with the places ``{role}`` and ``{text}``."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))


def maximal_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """``conv_id, n_turns, text`` of each conversation that no longer one continues.

    A log that saves a conversation after every turn holds it many times, each time
    as the beginning of the next. A hash rolls over the turns (their place, role and
    text), so that equal beginnings have equal hashes, and a conversation goes if its
    whole hash is that of a beginning elsewhere. Of equal conversations the one with the
    smallest id stays.

    Repeated rows count once. Turns with the same number are ordered by role and
    text; a null number comes first, and a null role or text counts as empty. Rows without a
    conversation id belong to none and are left out.
    """
    rows = (turns.where(F.col("conv_id").isNotNull())
            .select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                         for c in ("role", "text")]).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    beginnings = numbered.select(
        "conv_id", "place", F.lead("place").over(by_place).isNull().alias("whole"),
        *[F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(
            by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"hash_{seed}")
          for seed in (1, 2)])
    same = ["place", "hash_1", "hash_2"]
    continued = beginnings.where(~F.col("whole")).select(*same).distinct()
    kept = (beginnings.where("whole").groupBy(*same).agg(F.min("conv_id").alias("conv_id"))
            .join(continued, same, "left_anti"))
    turn = F.struct("place", render_turn(F.col("role"), F.col("text"), template).alias("shown"))
    return (numbered.join(kept.select("conv_id"), "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"),
                                    F.sort_array(F.collect_list(turn)).alias("_turns"))
            .select("conv_id", "n_turns", F.array_join("_turns.shown", "").alias("text")))
