"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are pre-aggregated per source before any shuffle, so even the largest source is one row. The
sources table is never collected to the driver, so it scales to one source per web host.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vaultmere.llm.corpus import text_of, unique_column_name, word_count
from vaultmere.operators.joins import skew_join
from vaultmere.operators.ranking import with_global_row_number
from vaultmere.sources.scratch import materialize

# Adds a `weight` column to a table of `source` and `source_size`. Weights are relative.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 53


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key `None` matches documents with a null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source = col("source")
        cases = [
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, "position", asc_nulls_last("source"))
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        weight = lit([float(value) for value in weights])[weight_index]
        return ranked.withColumn("weight", weight).drop("position")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute `source_size`, `weight`, `target` size, sampling `rate` and `seed` per `source`.

    A budget of `budget_share` times the corpus size is allocated by weight. Each target is capped
    at `max_repeats` times the source's size, and the excess is redistributed by weight. `size`
    measures a document and defaults to its word count. Null is treated as a regular source, and a
    source with zero size or weight gets a target and rate of zero.

    Sampling variance can leave a source with few documents far from its target, so each source uses
    the seed in `seeds` whose sampled size is closest to the target.
    """
    size = coalesce(word_count() if size is None else size, lit(0))
    doc_sizes = materialize(
        docs.select(_sampling_key().alias("identity"), "source", size.alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = weighting(materialize(sources))
    max_size = col("source_size") * float(max_repeats)
    target = least(
        col("weight") * _solve_size_per_weight(sources, max_size, budget_share),
        max_size,
    )
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_repeats)
    )
    return materialize(
        _with_best_seed(
            sources.withColumns({"target": target, "rate": rate}), doc_sizes, seeds
        )
    )


def sample_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate`, and a sampled `n_copies`, to each row.

    `n_copies` is the integer part of the rate, plus one with probability equal to its fractional
    part. Sampling hashes the seed, `source` and `doc_id` (or the text if the id is null), so reruns
    and duplicate rows get the same count. Sources missing from the plan get zero copies.
    """
    joined, plan_col = _join_plan(docs, plan)
    plan_fields = {
        name: col(plan_col)[name] for name in ("source_size", "target", "rate")
    }
    n_copies = _copy_count(plan_fields["rate"], col(plan_col)["seed"], _sampling_key())
    return joined.withColumns(plan_fields | {"n_copies": n_copies}).drop(plan_col)


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: each row unchanged, `n_copies` times (see `sample_copy_counts`)."""
    joined, plan_col = _join_plan(docs, plan)
    n_copies = _copy_count(
        col(plan_col)["rate"], col(plan_col)["seed"], _sampling_key()
    )
    return joined.withColumn(plan_col, explode(array_repeat(lit(0), n_copies))).drop(
        plan_col
    )


def _solve_size_per_weight(
    sources: DataFrame, max_size: Column, budget_share: float
) -> float:
    """Increase the size per unit weight until the capped targets fill the budget (water-filling)."""
    size_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * size_per_weight > max_size
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(
            size_per_weight, (budget_share * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_best_seed(
    plan: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    joined, plan_col = _join_plan(doc_sizes, plan, "identity")

    def score_seed(seed: Column) -> Column:
        sampled_size = F.sum(
            col("size") * _copy_count(col("rate"), seed, col("identity"))
        )
        return struct(
            F.abs(sampled_size - col("target")).alias("miss"), seed.alias("seed")
        )

    best = array_min(array(*(score_seed(lit(seed).cast("bigint")) for seed in seeds)))
    flattened = joined.select("identity", "size", f"{plan_col}.*")
    return flattened.groupBy(*plan.columns).agg(best["seed"].alias("seed"))


def _join_plan(
    docs: DataFrame, plan: DataFrame, row_id: str = "doc_id"
) -> tuple[DataFrame, str]:
    join_key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    null_safe_source = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    keyed_plan = plan.select(
        null_safe_source.alias(join_key), struct("*").alias(plan_col)
    )
    keyed_docs = docs.withColumn(join_key, null_safe_source)
    return (
        skew_join(keyed_docs, keyed_plan, join_key, "left", row_id=[row_id]).drop(
            join_key
        ),
        plan_col,
    )


def _sampling_key() -> Column:
    fallback_key = when(col("doc_id").isNull(), text_of())
    return xxhash64("source", col("doc_id").cast("bigint"), fallback_key)


def _copy_count(rate: Column, seed: Column, sampling_key: Column) -> Column:
    uniform = shiftrightunsigned(
        xxhash64(seed, sampling_key), 64 - _RANDOM_BITS
    ) / float(2**_RANDOM_BITS)
    n_copies = floor(rate) + (uniform < rate - floor(rate)).cast("int")
    return coalesce(n_copies.cast("int"), lit(0))
