"""Format preference pairs: the turns both conversations share once, then two completions with loss masks.

Each pair has a chosen and a rejected conversation. Their longest common run of
opening turns is the prompt; what follows on either side is a completion. A mask
lists the character ranges of a completion that the model should learn: the
assistant's texts with their closing marks.

Turns follow their number, then role and text; a turn repeated exactly counts
once. A null role or text counts as empty. Equal conversations give two empty
completions, and a missing side an empty one. Markers inside a text are broken
by a space, so a text can't open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    for mark in (OPEN, CLOSE):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each pair: ``pair_id, shared_turns, prompt, chosen, chosen_mask, rejected, rejected_mask``.

    ``turns`` has ``pair_id``, ``chosen`` (boolean: the side), ``turn``, ``role``
    and ``text``. The windows hold one pair's turns; a pair is one row in the end,
    so its texts must fit in a row.
    """
    turns = turns.select("pair_id", "chosen", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.filter("pair_id is not null and chosen is not null").distinct()
    turns = turns.withColumn("k", F.row_number().over(Window.partitionBy("pair_id", "chosen").orderBy("turn", "role", "text")))

    place = Window.partitionBy("pair_id", "k")
    alike = (F.count("*").over(place) == 2) & (F.min(F.struct("role", "text")).over(place) == F.max(F.struct("role", "text")).over(place))
    pair = Window.partitionBy("pair_id")
    turns = turns.withColumn("alike", alike).withColumn("fork", F.min(F.when(~F.col("alike"), F.col("k"))).over(pair))
    shared = F.col("fork").isNull() | (F.col("k") < F.col("fork"))
    part = F.when(shared, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected")
    turns = turns.withColumn("part", part).filter("part != 'prompt' or chosen")

    head = F.concat(F.lit(OPEN), _plain(F.col("role")), F.lit("\n"))
    turns = turns.withColumn("head", F.length(head)).withColumn("shown", F.concat(head, _plain(F.col("text")), F.lit(CLOSE + "\n")))
    upto = Window.partitionBy("pair_id", "part").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("end", F.sum(F.length("shown")).over(upto))
    learned = F.struct((F.col("end") - F.length("shown") + F.col("head")).alias("start"), (F.col("end") - 1).alias("end"))

    def text_of(name: str) -> Column:
        rows = F.array_sort(F.collect_list(F.when(F.col("part") == name, F.struct("k", "shown"))))
        return F.array_join(F.transform(rows, lambda r: r["shown"]), "").alias(name)

    def mask_of(name: str) -> Column:
        return F.array_sort(F.collect_list(F.when((F.col("part") == name) & (F.col("role") == trained_role), learned))).alias(f"{name}_mask")

    return turns.groupBy("pair_id").agg(
        F.count(F.when(F.col("part") == "prompt", 1)).alias("shared_turns"), text_of("prompt"),
        text_of("chosen"), mask_of("chosen"), text_of("rejected"), mask_of("rejected"))
