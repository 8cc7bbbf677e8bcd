"""Quality rules with adaptive limits per language and source.

A quantile sketch counts a statistic's values in buckets of equal relative width, as in Masson et
al., "DDSketch" (2019). Sketches are plain rows that merge by summing counts, so they can be stored
and combined across batches, and results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.frames import join_as_struct, temp_column_name, store
from comanda.llm.text_statistics import text_counts, text_statistics
from comanda.operators.joins import union_all

GROUP_KEYS = ("lang", "source")

# Ratio of each bucket's upper bound to its lower bound, which limits a quantile's relative error.
BUCKET_RATIO = 1.01

# Base rules for all groups: minimum word count and maximum percentage of words in repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Statistics checked against an upper limit, and those checked against a lower limit.
UPPER_BOUNDED_STATS = (
    "mean_word_length",
    "symbol_share",
    "capital_share",
    "exclamation_share",
    "doubled_word_share",
    "top_word_share",
    "dup_line_share",
)
LOWER_BOUNDED_STATS = ("mean_word_length", "letter_share", "short_word_share")

# Minimum spread, for statistics that are constant across most documents in a group.
MIN_SPREAD = dict.fromkeys((*UPPER_BOUNDED_STATS, *LOWER_BOUNDED_STATS), 0.004) | {
    "letter_share": 0.012,
    "dup_line_share": 0.06,
}

_QUANTILES = (0.2, 0.5, 0.8)


def fails_base_rules(counts: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of language and source."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def sketch_statistics(docs: DataFrame, counts_col: str = "counts") -> DataFrame:
    """Build quantile sketches over the documents that pass the base rules.

    `counts_col` holds the output of `text_counts`. Returns `lang`, `source`, `statistic`, the
    bucket's upper bound `value`, and its document count `documents`.
    """
    statistics = text_statistics(F.col(counts_col))
    stat_names = ["n_words", *MIN_SPREAD]
    upper_bound = F.pow(F.lit(BUCKET_RATIO), F.ceil(F.log(BUCKET_RATIO, "value")))
    return (
        docs.filter(~fails_base_rules(F.col(counts_col)))
        .select(*GROUP_KEYS, *[statistics[name].alias(name) for name in stat_names])
        .unpivot(list(GROUP_KEYS), stat_names, "statistic", "value")
        .groupBy(
            *GROUP_KEYS, "statistic", F.coalesce(upper_bound, F.lit(0.0)).alias("value")
        )
        .agg(F.count("*").alias("documents"))
    )


def merge_sketches(*sketches: DataFrame, by: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge sketches across batches, or across groups when `by` has fewer keys."""
    buckets = union_all(sketches).groupBy(*by, "statistic", "value")
    return buckets.agg(F.sum("documents").alias("documents"))


def compute_adaptive_limits(
    sketches: DataFrame, spread_factor: float = 8.0, min_documents: int = 50
) -> DataFrame:
    """Compute `limits`, a map from statistic to allowed range, for each language and source.

    The range extends from the median by `spread_factor` times the distance to the 20th and 80th
    percentiles. It therefore rejects no fixed fraction of a clean group, and is robust to outliers
    that make up less than 20% of a group. A group with fewer than `min_documents` falls back to
    its language's limits, and a language with too few falls back to the corpus-wide limits.
    """
    sketches = store(sketches)
    group_ranges = sketches.select(*GROUP_KEYS, "statistic").distinct()
    for level, keys in {
        "own": GROUP_KEYS,
        "language": GROUP_KEYS[:1],
        "corpus": (),
    }.items():
        limits = _compute_limits(merge_sketches(sketches, by=keys), keys, spread_factor)
        eligible_limits = store(
            limits.filter(F.col("documents") >= (min_documents if keys else 0))
        )
        group_ranges = join_as_struct(
            group_ranges,
            level,
            eligible_limits,
            {key: F.col(key) for key in (*keys, "statistic")},
        )
    entry = F.struct(
        "statistic", F.coalesce("own.range", "language.range", "corpus.range")
    )
    range_by_statistic = F.map_from_entries(F.collect_list(entry))
    return store(
        group_ranges.groupBy(*GROUP_KEYS).agg(range_by_statistic.alias("limits"))
    )


def apply_quality_rules(
    docs: DataFrame, limits: DataFrame, counts_col: str = "counts"
) -> DataFrame:
    """Add `base_failed`, `violations` (the out-of-range statistics) and the pass flag `kept`.

    Ratios have higher variance in short texts, so a text with a quarter of its group's median word
    count gets ranges twice as wide. Limits are inclusive. A null language or source forms a regular
    group, a null or empty text fails the base rules, and a group without limits is checked against
    the base rules only. Duplicate rows all count and get the same result.
    """
    result_col = temp_column_name()
    result_fields = {
        field: F.col(result_col)[field]
        for field in ("base_failed", "violations", "kept")
    }
    return (
        _with_verdict(docs, limits, counts_col, result_col)
        .withColumns(result_fields)
        .drop(result_col)
    )


def filter_by_adaptive_limits(docs: DataFrame) -> DataFrame:
    """Return the documents that pass `apply_quality_rules`, using limits computed from `docs`."""
    counts_col = temp_column_name()
    result_col = temp_column_name()
    docs_with_counts = docs.withColumn(counts_col, text_counts(F.col("text")))
    limits = compute_adaptive_limits(sketch_statistics(docs_with_counts, counts_col))
    evaluated_df = _with_verdict(docs_with_counts, limits, counts_col, result_col)
    return evaluated_df.filter(F.col(result_col)["kept"]).drop(counts_col, result_col)


def _compute_limits(
    sketches: DataFrame, keys: Sequence[str], spread_factor: float
) -> DataFrame:
    """Compute `documents` and `range` per sketch. A window partition holds one sketch's buckets."""
    window = Window.partitionBy(*keys, "statistic")
    rank = F.sum("documents").over(window.orderBy("value")) / F.sum("documents").over(
        window
    )
    low, median, high = (
        F.min(F.when(F.col("rank") >= q, F.col("value"))) for q in _QUANTILES
    )
    min_spread = F.create_map(*map(F.lit, chain(*MIN_SPREAD.items())))[
        F.col("statistic")
    ]
    allowed_range = F.struct(
        (median - spread_factor * F.greatest(median - low, min_spread)).alias("lower"),
        median.alias("median"),
        (median + spread_factor * F.greatest(high - median, min_spread)).alias("upper"),
    )
    ranked = sketches.withColumn("rank", rank).groupBy(*keys, "statistic")
    return ranked.agg(
        F.sum("documents").alias("documents"), allowed_range.alias("range")
    )


def _with_verdict(
    docs: DataFrame, limits: DataFrame, counts_col: str, output_col: str
) -> DataFrame:
    statistics = text_statistics(F.col(counts_col))
    ranges = F.col(output_col)["limits"]
    weight = F.sqrt(
        F.least(statistics["n_words"] / ranges["n_words"]["median"], F.lit(1.0))
    )

    def check_limit(statistic: str, bound: str) -> Column:
        median = ranges[statistic]["median"]
        deviation = (
            weight
            * (statistics[statistic] - median)
            / (ranges[statistic][bound] - median)
        )
        return F.when(deviation > 1, statistic)

    checks = [check_limit(s, "upper") for s in UPPER_BOUNDED_STATS] + [
        check_limit(s, "lower") for s in LOWER_BOUNDED_STATS
    ]
    violations = F.col(output_col)
    base_failed = fails_base_rules(F.col(counts_col))
    result = F.struct(
        base_failed.alias("base_failed"),
        violations.alias("violations"),
        (~base_failed & (F.size(violations) == 0)).alias("kept"),
    )
    joined_df = join_as_struct(
        docs, output_col, limits, {key: F.col(key) for key in GROUP_KEYS}
    )
    return joined_df.withColumn(
        output_col, F.array_compact(F.array(*checks))
    ).withColumn(output_col, result)
