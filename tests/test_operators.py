"""Test the generic DataFrame operators against brute-force Python implementations."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comanda.operators.columns import lowercase_column_names
from comanda.operators.components import connected_components, build_edit_distance_edges
from comanda.operators.median import compute_lower_median
from comanda.operators.ordering import (
    PARTITION_ID_COL,
    first_per_key,
    last_per_key,
    with_global_row_number,
    sort_into_partitions,
    with_previous_row,
)
from comanda.session import session_settings
from comanda.tables import Table
from tests.support import assert_rows, create_df, collect_rows

PAIRS = Table("pairs", {"key": "bigint", "value": "bigint"})
EVENTS = PAIRS.with_columns(time="bigint")
LINKS = Table("links", {"node": "bigint", "root": "bigint"})


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so small inputs span all shuffle partitions, as large ones would."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def expected_component_roots(edges) -> list[tuple]:
    components: list[set] = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]


small_pairs = st.lists(
    st.tuples(st.none() | st.integers(0, 6), st.none() | st.integers(0, 3))
)


def test_global_row_numbers_follow_sort_order_across_partitions(spark, many_slices):
    rng = random.Random(2)
    rows = [(rng.choice([None, *range(30)]), rng.randrange(4)) for _ in range(900)]
    rows = rng.sample(rows + [(7, 1)] * 600, 1500)
    numbered_df = with_global_row_number(
        create_df(spark, PAIRS, rows), ["key", "value"], "no", start=2**40
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert_rows(numbered_df, [(2**40 + n, *row) for n, row in enumerate(sorted_rows)])


def test_global_row_number_handles_empty_input(spark):
    assert (
        with_global_row_number(create_df(spark, PAIRS, []), ["key"], "no").collect()
        == []
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, many_slices):
    duplicates_df = spark.range(8000, numPartitions=16).select(F.lit(1).alias("key"))
    partition_sizes_df = (
        sort_into_partitions(duplicates_df, ["key"]).groupBy(PARTITION_ID_COL).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 2000


def test_previous_rows_are_found_across_partitions_and_gaps(spark, many_slices):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 5, 5, 5, 5, 9]), rng.choice([None, 1, 2]), t)
        for t in range(800)
    ]
    partitioned_df = sort_into_partitions(
        create_df(spark, EVENTS, rows), ["key", "time"]
    )
    filtered_df = partitioned_df.filter(~F.col("time").between(100, 600))

    expected, previous_by_key = [], {}
    for key, value, time in (row for row in rows if not 100 <= row[2] <= 600):
        expected.append((time, *previous_by_key.get(key, (None, None))))
        previous_by_key[key] = (value, time)
    result_df = with_previous_row(filtered_df, ["key"], ["value", "time"])
    assert_rows(
        result_df.select("time", "previous.value", F.col("previous.time").alias("t")),
        expected,
    )


def test_first_and_last_rows_per_key(spark):
    df = create_df(spark, EVENTS, [(1, 5, 2), (1, 6, 2), (1, 9, None), (None, 3, 1)])
    assert_rows(first_per_key(df, ["key"], ["time"]), [(1, 9, None), (None, 3, 1)])
    assert_rows(last_per_key(df, ["key"], ["time"]), [(1, 6, 2), (None, 3, 1)])


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        1: [5],
        2: [1, 2],
        3: [0] * 50 + [9] * 50,
        4: [rng.randrange(-(10**6), 10**6) for _ in range(1001)],
        5: [10**12 + rng.randrange(1000) for _ in range(500)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [(1, None), (6, None)]
    medians_df = compute_lower_median(
        create_df(spark, PAIRS, rows), ["key"], "value", "m"
    )
    assert_rows(
        medians_df,
        [(key, statistics.median_low(values)) for key, values in groups.items()],
    )


def test_connected_components_of_long_path_and_random_graph(spark):
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    edges += [(2000, 2000), *edges[:5]]
    assert_rows(
        connected_components(create_df(spark, LINKS, edges)),
        expected_component_roots(edges),
    )


def test_edit_distance_edges_yield_same_components_as_pairwise_comparison(spark):
    def is_single_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(a[:n] + a[n + 1 :] == b for n in range(len(a)))

    rng = random.Random(6)
    words = ["".join(rng.choices("abc🌶 ", k=rng.randrange(3, 7))) for _ in range(250)]
    words += ["", "x", "uvw", "vuw"]
    words_df = create_df(
        spark, Table("words", {"word": "string"}), [(word,) for word in words]
    )

    edges = collect_rows(build_edit_distance_edges(words_df, "word"))

    pairs = [
        (a, b) for a, b in itertools.permutations(set(words), 2) if is_single_edit(a, b)
    ]
    assert sorted(expected_component_roots(edges)) == sorted(
        expected_component_roots(pairs)
    )


def test_column_names_are_lower_cased(spark):
    assert lowercase_column_names(
        create_df(spark, PAIRS, []).toDF("Fecha", "TOTAL")
    ).columns == [
        "fecha",
        "total",
    ]
    with pytest.raises(ValueError, match="total"):
        lowercase_column_names(create_df(spark, PAIRS, []).toDF("Total", "TOTAL"))
