"""Chat-formatted preference pairs with their common beginning rendered once.

Two conversations of a pair, one chosen and one rejected, share their first
turns.  The longest common prefix of turns becomes the prompt, and the rest of
each side its completion, with the character spans that count towards the loss.
Where a turn begins is a running sum over the turns before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, STOP = "<|im_start|>", "<|im_end|>"
PARTS = ("prompt", "chosen", "rejected")


def preference_pairs(turns: DataFrame) -> DataFrame:
    """Format pairs of conversations for preference training.

    ``turns`` has ``pair_id``, ``chosen`` (true for the chosen side, false for the
    rejected), ``turn``, ``role`` and ``text``; other columns are ignored.  Returns one
    row per pair, whatever its length: ``pair_id``, ``prompt``, ``chosen``, ``rejected``,
    and ``chosen_loss`` and ``rejected_loss``, the spans of each completion in
    characters that count: what the assistant says, the end mark included.

    Exactly repeated rows count once.  Different turns under one number keep the
    order of role and text; turns without a number come first.  A missing role is
    ``unknown``, a missing text empty, and marks of the format within texts are
    removed.  Equal sides give a prompt and two empty completions.  A NULL
    ``pair_id`` is a pair of its own; rows without a side are left out.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    said = F.struct("role", "text")
    each = turns.where("chosen IS NOT NULL").select("pair_id", "chosen", number.alias("turn"), "role", "text").distinct()
    sides = each.groupBy("pair_id", "turn").agg(*[F.sort_array(F.collect_list(F.when(side, said))).alias(name) for name, side in (
        ("one", F.col("chosen")), ("other", ~F.col("chosen")))])
    parting = sides.groupBy(F.col("pair_id").alias("of")).agg(F.min(F.when(F.col("one") != F.col("other"), F.col("turn"))).alias("parting"))
    common = F.coalesce(F.col("turn") < F.col("parting"), F.lit(True))
    part = F.when(~common, F.when(F.col("chosen"), "chosen").otherwise("rejected")).when(F.col("chosen"), "prompt")
    clean = F.replace(F.replace(F.coalesce("text", F.lit("")), F.lit(BEGIN), F.lit("")), F.lit(STOP), F.lit(""))
    speaker = F.coalesce("role", F.lit("unknown"))
    shown = (each.join(parting, F.col("pair_id").eqNullSafe(F.col("of")))
             .select("pair_id", part.alias("part"), "turn", "role", "text", (speaker == "assistant").alias("counts"),
                     F.concat(F.lit(BEGIN), speaker, F.lit("\n")).alias("head"), F.concat(clean, F.lit(STOP)).alias("said"))
             .where("part IS NOT NULL"))  # the rejected side's copy of the prompt
    so_far = Window.partitionBy("pair_id", "part").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    piece = F.concat("head", "said", F.lit("\n"))
    ends = shown.withColumn("end", F.sum(F.length(piece)).over(so_far).cast("int") - 1)
    span = F.when(F.col("counts"), F.struct((F.col("end") - F.length("said")).alias("start"), "end"))
    parts = (ends.select("pair_id", "part", F.struct("end", piece.alias("piece"), span.alias("span")).alias("t")).groupBy("pair_id")
             .agg(*[F.sort_array(F.collect_list(F.when(F.col("part") == name, F.col("t")))).alias(name) for name in PARTS]))

    def loss(name: str) -> Column:
        return F.filter(F.col(f"{name}.span"), lambda s: s.isNotNull()).alias(f"{name}_loss")

    return parts.select("pair_id", *[F.array_join(F.col(f"{name}.piece"), "").alias(name) for name in PARTS], loss("chosen"), loss("rejected"))
