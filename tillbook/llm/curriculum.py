"""Mix data sources according to target weights that change during training.

Training progress runs from position 0 to 1. A source's schedule defines its weight at evenly spaced
positions, with linear interpolation between them. The schedule's integral sets the source's share
of the budget, and its cumulative integral sets how many words are consumed by each position. Each
source's documents are shuffled into a stream that repeats every epoch, and a document is scheduled
where the cumulative word count reaches its midpoint. Only built-in Spark SQL functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.frames import bind_once, deduplicate_by_id, extract_words, workspace
from tillbook.sources.scratch import materialize


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` to sources round-robin, in code point order with nulls last.

    Returns source and weights.
    """
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    choices = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weights", choices[source_index % len(schedules)])
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often, and at which training positions, each document is sampled.

    `schedules` has one row per source with its `weights`. A total of `budget` times the corpus word
    count is allocated in proportion to mean weight. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed. Documents are never split, so a source misses
    its target by at most half a document. The result is deterministic for the same rows and `seed`,
    regardless of partitioning.

    Returns one row per document: doc_id, size (words), source_size, target, taken (words, including
    repeats), source and positions (one per occurrence).

    A null source is treated as its own source. Null and empty texts have size 0 and are never
    sampled, nor are documents from a source without a schedule. Null and negative weights are
    treated as 0. If a source has several schedules, the lexicographically greatest is used. Text
    length is unlimited. Rows with a null doc_id are dropped, and the rest are deduplicated by
    doc_id, keeping the greatest text. Other columns are ignored. Empty input yields empty output.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    spark = docs.sparkSession
    with workspace(spark) as persist_result:
        docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
        word_count = size(extract_words(col("text"))).cast("long").alias("size")
        doc_sizes = materialize(docs.select("doc_id", "source", word_count))

        # The stream is in hash order, so leading bits define contiguous buckets for separate tasks.
        bucket_bits = (
            int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
        )
        doc_hash = xxhash64("doc_id", lit(seed))
        doc_sizes = doc_sizes.withColumns(
            {"key": _source_key(), "stretch": shiftright(doc_hash, 64 - bucket_bits)}
        )
        bucket_sizes = materialize(
            doc_sizes.groupBy("key", "stretch").agg(F.sum("size").alias("size"))
        )
        source_sizes = bucket_sizes.groupBy("key").agg(
            F.sum("size").alias("source_size")
        )
        targets = materialize(
            _allocate_budget(
                source_sizes, _integrate_schedules(schedules), budget, max_epochs
            )
        )

        bucket_offset = _exclusive_running_sum(
            "size", Window.partitionBy("key").orderBy("stretch")
        )
        bucket_starts = materialize(
            bucket_sizes.select("key", "stretch", bucket_offset.alias("start"))
        )
        offset_in_bucket = _exclusive_running_sum(
            "size", Window.partitionBy("key", "stretch").orderBy(doc_hash, "doc_id")
        )
        streams = doc_sizes.join(bucket_starts, ["key", "stretch"])
        streams = streams.withColumn(
            "middle", col("start") + offset_in_bucket + col("size") / 2
        )
        scheduled = streams.join(targets, "key").withColumn(
            "positions", _compute_training_positions(max_epochs)
        )
        sampled_words = (size("positions") * col("size")).alias("taken")
        return persist_result(
            scheduled.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "source",
                "positions",
            )
        )


def expand_in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` once per position in `plan`, globally sorted by position.

    Ties are broken by ascending doc_id. All columns are preserved.
    """
    packed = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    # The plan has a row for every document, so use a sort-merge join instead of broadcasting it.
    planned = packed.join(plan.select("doc_id", "positions").hint("merge"), "doc_id")
    exploded = planned.select("doc_id", "row", explode("positions").alias("position"))
    return exploded.orderBy("position", "doc_id").select("row.*")


def _source_key() -> Column:
    """Encode the source as a null-safe join key."""
    return to_json(array(col("source").cast("string")))


def _exclusive_running_sum(value: Column | str, window: Window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return the `weights` (at least two), cumulative `areas` and `mean` weight per source key."""
    clamped_weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    non_empty = schedules.filter(size("weights") > 0)
    per_source = non_empty.groupBy(_source_key().alias("key")).agg(
        F.max(clamped_weights).alias("weights")
    )
    weights = col("weights")
    constant_schedule = when(size(weights) == 1, concat(weights, weights))
    per_source = per_source.withColumn("weights", constant_schedule.otherwise(weights))
    areas = aggregate(
        sequence(lit(1), size(weights) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    mean = element_at("areas", -1) / (size(weights) - 1)
    return per_source.withColumn("areas", areas).withColumn("mean", mean)


def _allocate_budget(
    source_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by mean weight, subject to per-source caps (water-filling).

    Sources saturate in order of cap / weight. Each source gives a candidate rate per unit of weight
    by assuming all earlier sources are saturated. No candidate exceeds the true rate and one equals
    it, so the maximum is used. Only one row per source is sorted.
    """
    weighted = source_sizes.join(schedules, "key", "left").fillna({"mean": 0.0})
    mean = col("mean")
    cap = when(mean > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_order = [try_divide(cap, mean), col("key")]
    global_window = Window.partitionBy()
    remaining_budget = F.sum("source_size").over(
        global_window
    ) * budget - _exclusive_running_sum(cap, Window.orderBy(*saturation_order))
    remaining_weight = F.sum(mean).over(
        Window.orderBy(*(column.desc() for column in saturation_order))
    )
    with_rates = weighted.withColumn(
        "rate", coalesce(try_divide(remaining_budget, remaining_weight), lit(0.0))
    )
    target = least(cap, mean * F.max("rate").over(global_window)).alias("target")
    return with_rates.select("key", "source_size", "weights", "areas", target)


def _compute_training_positions(max_epochs: float) -> Column:
    """Map a document's midpoint in each epoch to a training position, up to the source's target."""
    epochs = sequence(lit(0), lit(math.ceil(max_epochs) - 1))
    midpoints = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    within_target = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    total_area = element_at("areas", -1)
    return transform(
        within_target,
        lambda midpoint: _invert_schedule_integral(
            midpoint / col("target") * total_area
        ),
    )


def _invert_schedule_integral(area: Column) -> Column:
    """Find where the schedule's integral equals `area` by solving a quadratic in one segment."""
    weights, areas = col("weights"), col("areas")
    num_segments = size(weights) - 1

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - areas[segment]
        start_weight = weights[segment]
        discriminant = (
            start_weight * start_weight
            + 2 * (weights[segment + 1] - start_weight) * remaining_area
        )
        fraction = try_divide(
            2 * remaining_area, start_weight + sqrt(greatest(discriminant, lit(0.0)))
        )
        return (segment + coalesce(fraction, lit(0.0))) / num_segments

    breakpoints_reached = size(
        F.filter(areas, lambda cumulative_area: cumulative_area <= area)
    )
    return bind_once(least(breakpoints_reached, num_segments) - 1, solve_in_segment)
