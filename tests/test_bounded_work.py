"""Tests for the number of shuffles per job and the number of rows per task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from comanda.models.anomalies import score_store_days
from comanda.models.assortment import aggregate_product_units, recommend_products
from comanda.operators import spread
from comanda.operators.joins import with_bloom_filter_flag
from comanda.plans import star
from comanda.reports.stock import sales_with_opening_stock
from comanda.session import bulk_settings, session_settings
from comanda.sources import snapshot as snapshots
from comanda.sources.csv_feeds import stream_feed
from comanda.sources.text_files import TextFolder, read_lines
from comanda.storage.scratch import ScratchSpace
from comanda.storage.warehouse import Warehouse
from comanda.streaming.runner import await_with_progress
from comanda.streaming.uploads import merge_uploads
from comanda.tables import (
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    KEY_COLUMNS,
    SALES,
    SALES_FINAL,
)
from tests.support import assert_rows, list_data_files, day, collect_rows, write_files

SALES_HEADER = "fecha,tienda,producto,cantidad,total\n"


@pytest.fixture
def sales(spark):
    """Return 6,000 sales with unique keys: 20 days, 30 stores and 10 products per store."""
    return spark.range(6000, numPartitions=2).selectExpr(
        "date_add(DATE '2026-03-01', int(id div 300)) AS fecha",
        "string(id % 30) AS tienda",
        "string(id div 30 % 10 + id % 3) AS producto",
        "id % 7 + 1 AS cantidad",
        "id / 4 AS total",
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 250)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate result, in materialization order."""
    plans = []
    original_materialize = ScratchSpace.materialize

    def materialize_spy(scratch, df):
        plans.append(get_physical_plan(df))
        return original_materialize(scratch, df)

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    return plans


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(plan: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\),", plan)
    ]


def test_bloom_filter_has_no_false_negatives_across_join_key_types(spark):
    lookup_df = spark.range(0, 5000, 10).selectExpr("int(id) AS id")
    flagged_df = with_bloom_filter_flag(spark.range(5000), lookup_df, ["id"], "near")
    candidate_ids = {row.id for row in flagged_df.filter("near").collect()}
    assert candidate_ids >= set(range(0, 5000, 10)) and len(candidate_ids) < 510


def test_overlapping_bulk_settings_respect_and_restore_session_config(spark):
    split_key = "spark.sql.files.maxPartitionBytes"
    codec_key = "spark.sql.parquet.compression.codec"
    first_context = bulk_settings(spark)
    second_context = bulk_settings(spark)
    with session_settings(spark, {codec_key: "gzip"}):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert (spark.conf.get(split_key), spark.conf.get(codec_key)) == (
                "16m",
                "gzip",
            )
        assert (spark.conf.get(split_key, None), spark.conf.get(codec_key)) == (
            None,
            "gzip",
        )


@pytest.mark.parametrize(("least_rows", "shuffles"), [(300, 0), (301, 1)])
def test_snapshot_copy_shuffles_only_to_avoid_small_files(
    spark, sales, tmp_path, monkeypatch, least_rows, shuffles
):
    plans, original_insert = [], Warehouse._insert

    def insert_spy(warehouse, table, df, verb):
        plans.append(get_physical_plan(df))
        original_insert(warehouse, table, df, verb)

    monkeypatch.setattr(Warehouse, "_insert", insert_spy)
    monkeypatch.setattr(snapshots, "MIN_ROWS_PER_FILE", least_rows)
    sales.write.parquet(str(tmp_path / "sales_final.parquet"))
    working_copy = snapshots.Snapshot(spark, str(tmp_path)).warehouse(SALES_FINAL)
    assert_rows(working_copy.read(SALES_FINAL), collect_rows(sales))
    assert [len(get_shuffle_partition_counts(plan)) for plan in plans] == [shuffles]


def test_fact_rebuild_sorts_by_store_before_shuffle_and_writes_zstd(
    warehouse, sales, stored_plans
):
    warehouse.ensure(DIM_STORE, DIM_PRODUCT)
    star.rebuild_fact(warehouse, star.SALES_FACT, sales)
    [plan] = stored_plans
    assert "Sort [hash(tienda" in plan.partition("rangepartitioning")[2]
    assert {file.suffixes[-2] for file in list_data_files(warehouse, FACT_SALES)} == {
        ".zstd"
    }


def test_streaming_upload_merge_uses_small_input_splits(
    spark, run, tmp_path, monkeypatch
):
    split_sizes = set()
    original_materialize = ScratchSpace.materialize

    def materialize_spy(scratch, df):
        split_sizes.add(df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))
        return original_materialize(scratch, df)

    monkeypatch.setattr(ScratchSpace, "materialize", materialize_spy)
    sales_dir = write_files(
        tmp_path / "sales", {"a.csv": SALES_HEADER + "2026-03-01,Sur,Taco,1,1"}
    )
    await_with_progress(merge_uploads(stream_feed(spark, sales_dir, SALES), run, SALES))
    assert_rows(run.warehouse.read(SALES_FINAL), [(day(1), "Sur", "Taco", 1, 1.0)])
    assert split_sizes == {"16m"}


def test_repartitions_stores_before_exploding_candidates(sales, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    recommendations_df = recommend_products(aggregate_product_units(sales), groups=3)
    assert (
        get_shuffle_partition_counts(
            get_physical_plan(recommendations_df).partition("Generate explode")[2]
        )[0]
        >= 15
    )
    unsold_products = {0: ("10", "11"), 1: ("0", "11"), 2: ("0", "1")}
    expected = [
        (str(store), product)
        for store in range(30)
        for product in unsold_products[store % 3]
    ]
    assert_rows(recommendations_df.drop("place"), expected)


def test_reads_hundreds_of_small_files_in_one_partition(spark, tmp_path):
    sales_dir = write_files(
        tmp_path / "sales", {f"{n}.csv": SALES_HEADER for n in range(400)}
    )
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ), bulk_settings(spark):
        assert read_lines(spark.read, TextFolder(sales_dir)).rdd.getNumPartitions() == 1


def test_opening_stock_uses_one_shuffle_with_bounded_partition_size(sales, small_tasks):
    inventory_df = sales.select(*KEY_COLUMNS, F.col("cantidad").alias("stock"))
    plan = get_physical_plan(sales_with_opening_stock(sales, inventory_df))
    [num_partitions] = get_shuffle_partition_counts(plan)
    assert num_partitions >= 48 and "Aggregate" not in plan.rpartition("Exchange")[2]

    skewed_df = sales.withColumns({"tienda": F.lit("Sur"), "producto": F.lit("Taco")})
    plan = get_physical_plan(sales_with_opening_stock(skewed_df, inventory_df))
    assert "Aggregate" in plan.rpartition("Exchange")[2]


def test_daily_signals_use_one_shuffle_with_bounded_partition_size(
    sales, small_tasks, stored_plans
):
    score_store_days(sales)
    [num_partitions] = get_shuffle_partition_counts(stored_plans[0])
    assert num_partitions >= 24
