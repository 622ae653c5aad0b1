"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import saved

SLICES = 4096  # slices of a source's shuffled order, and of one unit of virtual time


def source_targets(totals: DataFrame, weights: Sequence[float], budget_ratio: float, max_repeats: int) -> DataFrame:
    """Words each source should give to the mix.

    ``totals`` has ``source, source_size``, one row per source. Sources in
    code-point order, null last, take the ``weights`` in turn, repeating. They
    share ``budget_ratio`` times all words by weight, but none gets more than
    ``max_repeats`` times its own size; what a full source leaves over is
    shared among the others in the same way. Returns ``source, source_size,
    target`` (double).

    A common level of words per unit of weight solves this: the sources that
    fill up first are those with the fewest words per unit, so the level after
    the k fullest follows from running sums over the list of sources.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    listed = totals.select("*", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight"))
    listed = listed.withColumn("cap", max_repeats * F.col("source_size").cast("double"))
    by_fullness = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_fullness.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spare = budget_ratio * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    level = listed.withColumn("level", spare / open_weight)
    reached = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)
    share = F.least("cap", F.coalesce(reached["level"] * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: Sequence[float] = (5, 2, 1),
    budget_ratio: float = 1.5,
    max_repeats: int = 2,
    seed: int = 1,
) -> DataFrame:
    """How many copies of each document a mix with weighted sources takes.

    Every source queues its documents in a shuffled order, ``max_repeats``
    times over. A copy's virtual finish time is the words its source has
    queued up to and including it, divided by the source's target. The mix
    takes copies in the order of their finish times, over all sources, until the
    total budget is used up, so every source reaches its target at time 1.

    Returns one row per input row: ``doc`` (struct of the input's columns, so
    no name can clash), ``source_size, target, copies, taken`` (words taken,
    repeats counted). Null sizes count as 0 and documents of size 0 are never
    taken. Null is a source like any other. The order depends on ids, sizes and
    ``seed`` alone, so reruns agree; rows equal in id and size are
    interchangeable. An empty table gives an empty result.

    A source is cut into slices of its shuffled order, and a running sum over
    the slices' totals tells each slice where it starts, so a source with a
    third of all rows is spread over many tasks. The budget's end is found in
    the same way: from totals per slice of virtual time, and then row by row
    in the one slice where the budget runs out.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    shuffled = F.xxhash64(F.lit(seed), F.col(f"doc.`{id_col}`"), F.col(f"doc.`{size_col}`"))
    row = row.select(
        "doc",
        F.col(f"doc.`{source_col}`").alias("source"),
        F.coalesce(F.col(f"doc.`{size_col}`").cast("long"), F.lit(0)).alias("size"),
        shuffled.alias("place"),
    ).withColumn("slice", F.shiftright("place", 64 - SLICES.bit_length() + 1))

    slices = saved(row.groupBy("source", "slice").agg(F.sum("size").alias("words")), "mix-slices")
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = saved(source_targets(totals, weights, budget_ratio, max_repeats), "mix-targets")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets, starts.source.eqNullSafe(targets.source)).select(
        starts.source.alias("s"), F.col("slice").alias("k"), "start", "source_size", "target"
    )

    inside = Window.partitionBy("source", "slice").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = row.withColumn("queued", F.sum("size").over(inside))
    queued = queued.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
    queued = saved(queued.select("doc", "source", "size", "place", "source_size", "target", (F.col("start") + F.col("queued")).alias("queued")), "mix-queue")

    def finish(turn):
        return (F.col("queued") + turn * F.col("source_size")) / F.col("target")

    turns = F.explode(F.array(*(F.lit(t) for t in range(max_repeats))))
    copies = queued.where("size > 0 and target > 0").select("source", "size", "place", turns.alias("turn"), "queued", "source_size", "target")
    copies = copies.select("size", F.struct(finish(F.col("turn")).alias("time"), "source", "place", "queued").alias("at"))
    time = F.col("at.time")
    late = SLICES + F.floor(F.log2(F.greatest(time, F.lit(1.0))) * 64)  # after time 1 the slices widen
    copies = copies.withColumn("span", F.when(time < 1, F.floor(time * SLICES)).otherwise(late))
    spans = copies.groupBy("span").agg(F.sum("size").alias("words"))
    spans = spans.withColumn("total", F.sum("words").over(Window.orderBy("span")))
    budget = budget_ratio * (targets.agg(F.sum("source_size")).first()[0] or 0)
    last = spans.where(F.col("total") > budget).orderBy("span").first()
    if last is None:
        taken = F.size(F.array(*(F.lit(t) for t in range(max_repeats))))
    else:
        so_far = last["total"] - last["words"]
        edge = copies.where(F.col("span") == last["span"])
        edge = edge.withColumn("total", F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)) + so_far)
        end = edge.where(F.col("total") > budget).agg(F.min("at").alias("end"))
        queued = queued.join(F.broadcast(end))  # one row
        taken = sum(
            F.when(F.struct(finish(F.lit(t)).alias("time"), "source", "place", "queued") < F.col("end"), 1).otherwise(0)
            for t in range(max_repeats)
        )
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), taken).otherwise(0)
    out = queued.withColumn("copies", taken.cast("int"))
    return out.select("doc", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
