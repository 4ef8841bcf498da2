"""Mix corpus sources to target weights by upsampling and downsampling documents."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from veilhouse.llm.rows import pack_rows, unpack_rows
from veilhouse.llm.words import word_count
from veilhouse.operators.joins import lookup_join
from veilhouse.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Relative deviation from the target that triggers resampling, and the attempt limit per source.
_TOLERANCE = 0.05
_MAX_ATTEMPTS = 16

# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_BITS = 33


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add the ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` columns.

    Sizes are word counts; null text counts as zero. A total of ``budget`` times the corpus size is
    allocated to the sources by weight. Each target is capped at ``max_rate`` times the source's
    size, and the excess is redistributed. ``weights`` is either a mapping by source, where missing
    sources get weight 0, or a sequence assigned round-robin to the sources in code point order,
    nulls last.

    Each row gets ``floor(rate)`` copies, plus one with probability equal to the fractional part.
    Sampling uses a hash of ``seed``, id and text, so it is consistent across reruns and duplicate
    rows. A source with few documents can miss its target by more than 5%. It is then resampled with
    additional seeds, using the first attempt within tolerance or, failing that, the closest. A
    source with no words has rate 0.
    """
    input_columns = id_column, text_column, source_column
    plan_df = _with_copy_counts(docs, weights, budget, max_rate, seed, *input_columns)
    output_columns = "size", "source_size", "target", "rate", "copies"
    return unpack_rows(plan_df, **{name: col(name) for name in output_columns})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from `plan_mix`."""
    input_columns = id_column, text_column, source_column
    plan_df = _with_copy_counts(docs, weights, budget, max_rate, seed, *input_columns)
    return unpack_rows(plan_df.select("row", explode(array_repeat(lit(0), "copies"))))


def _with_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float,
    max_rate: float,
    seed: int,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, budget or rate may be negative"
        )
    packed_df = pack_rows(
        docs,
        source=_source_key(col(source_column)),
        size=word_count(col(text_column)),
        identity=xxhash64(lit(seed), id_column, text_column),
    )
    doc_sizes_df = materialize(packed_df.drop("row"), "sizes")
    rates_df = _compute_sampling_rates(doc_sizes_df, weights, budget, float(max_rate))

    sampled_sizes = [F.sum(col("size") * _copies(lit(i))) for i in range(_MAX_ATTEMPTS)]
    deviations = [
        greatest(F.abs(n - col("target")), _TOLERANCE * col("target"))
        for n in sampled_sizes
    ]
    best_attempt = (array_position("misses", array_min("misses")) - 1).cast("int")
    sources_df = (
        lookup_join(doc_sizes_df, rates_df, ["source"])
        .groupBy(*rates_df.columns)
        .agg(array(*deviations).alias("misses"))
        .select(*rates_df.columns, best_attempt.alias("attempt"))
    )
    plan_df = lookup_join(packed_df, materialize(sources_df), ["source"])
    return plan_df.withColumn("copies", _copies(col("attempt")))


def _copies(attempt: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64("identity", attempt), 11) / 2.0**53
    return (floor("rate") + (uniform < col("rate") % 1).cast("int")).cast("int")


def _compute_sampling_rates(
    doc_sizes_df: DataFrame, weights: Weights, budget: float, max_rate: float
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` for each ``source``."""
    size = col("source_size")
    sizes_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = _with_source_weights(sizes_df, weights).withColumn(
        "ceiling", size * max_rate
    )
    allocation = col("weight") * _solve_words_per_weight(sources_df, budget)
    rate = when(size == 0, 0.0).otherwise(least(lit(max_rate), allocation / size))
    target = least("ceiling", allocation)
    return sources_df.select("source", size, target.alias("target"), rate.alias("rate"))


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source's sort order, nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _with_source_weights(df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            (_source_key(lit(name)), lit(float(weights[name]))) for name in weights
        ]
        weight_map = create_map(*[column for entry in entries for column in entry])
        weight = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
        return materialize(df).withColumn("weight", weight)

    # Source cardinality can be high (e.g. web domains), so number the rows per partition.
    sorted_df = materialize(
        df.orderBy("source").withColumn("at", monotonically_increasing_id())
    )
    partition_id = shiftright("at", _ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    row_index = lit(list(offsets))[partition_id] + col("at") % 2**_ROW_BITS
    weight_idx = (row_index % len(weights)).cast("int")
    return sorted_df.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    )


def _solve_words_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Increase the words per unit of weight until uncapped sources absorb the remaining budget."""
    unit_size, prev_n_capped = 0.0, None
    while True:
        is_capped = col("ceiling") <= unit_size * col("weight")
        n_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("ceiling")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).collect()[0]
        if n_capped == prev_n_capped or not uncapped_weight:
            return unit_size
        unit_size = max(
            unit_size, (budget * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
