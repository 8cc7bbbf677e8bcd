"""Tests for warehouse tables, their evolution, and recovery from partial writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from comanda.cli import main
from comanda.sources.snapshot import Snapshot
from comanda.storage import working_copies
from comanda.storage.files import SharedPath
from comanda.storage.scratch import ScratchSpace, get_checkpoint_dir
from comanda.storage.upsert import replace_by_key, upsert
from comanda.storage.warehouse import Warehouse
from comanda.tables import DIM_DATE, KEY_COLUMNS, SALES_FINAL, SALES_STAGING
from tests.support import assert_rows, list_data_files, day, create_df

HISTORY = [
    (day(1), "Sur", "Taco", 1, 10.0),
    (day(2), "Sur", "Taco", 2, 20.0),
    (day(2), "Sur", "Flan", 3, 30.0),
    (None, "Sur", "Taco", 4, 40.0),
]
CORRECTION = (day(2), "Sur", "Taco", 9, 90.0)
CORRECTED_HISTORY = [HISTORY[0], CORRECTION, *HISTORY[2:]]


@pytest.fixture
def filled(spark, warehouse) -> Warehouse:
    warehouse.append(SALES_FINAL, create_df(spark, SALES_FINAL, HISTORY))
    return warehouse


def reopen_without_metastore(warehouse: Warehouse) -> Warehouse:
    """Reopen the location under a new database to simulate a session without a metastore."""
    return Warehouse(
        warehouse.spark, str(warehouse.location), f"{warehouse.database}_again"
    )


def test_rejects_database_location_mismatch(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="is at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "José's data 100%"))
    warehouse.append(SALES_FINAL, create_df(spark, SALES_FINAL, HISTORY))
    new_row = (day(3), "Sur", "Taco", 5, 50.0)
    upsert(
        warehouse,
        SALES_FINAL,
        create_df(spark, SALES_FINAL, [CORRECTION, new_row]),
        KEY_COLUMNS,
    )
    assert_rows(warehouse.read(SALES_FINAL), [*CORRECTED_HISTORY, new_row])
    assert [path.name for path in tmp_path.iterdir()] == ["José's data 100%"]


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    files_before = list_data_files(filled, SALES_FINAL)
    upsert(
        filled, SALES_FINAL, create_df(spark, SALES_FINAL, [CORRECTION]), KEY_COLUMNS
    )
    assert_rows(filled.read(SALES_FINAL), CORRECTED_HISTORY)
    changed_files = files_before ^ list_data_files(filled, SALES_FINAL)
    assert {file.parent.name for file in changed_files} == {"fecha=2026-03-02"}


def test_upsert_preserves_files_in_partitions_with_only_new_or_unchanged_rows(
    spark, filled
):
    new_rows = [(day(1), "Norte", "Taco", 5, 50.0), (day(3), "Sur", "Taco", None, None)]
    files_before = list_data_files(filled, SALES_FINAL)
    upsert(
        filled,
        SALES_FINAL,
        create_df(spark, SALES_FINAL, [HISTORY[0], CORRECTION, *new_rows]),
        KEY_COLUMNS,
    )
    files_after = list_data_files(filled, SALES_FINAL)
    assert {file.parent.name for file in files_before - files_after} == {
        "fecha=2026-03-02"
    }

    upsert(
        filled,
        SALES_FINAL,
        create_df(spark, SALES_FINAL, [CORRECTION, *new_rows]),
        KEY_COLUMNS,
    )
    assert list_data_files(filled, SALES_FINAL) == files_after
    assert_rows(filled.read(SALES_FINAL), [*CORRECTED_HISTORY, *new_rows])


def test_compaction_merges_files_only_in_recent_partitions(spark, filled):
    new_rows = [(day(n), "Norte", "Taco", 5, 50.0) for n in (1, 2)]
    upsert(filled, SALES_FINAL, create_df(spark, SALES_FINAL, new_rows), KEY_COLUMNS)
    main(
        [
            "compact-history",
            "sales",
            "--since",
            "2026-03-02",
            "--warehouse",
            str(filled.location),
        ]
    )
    partition_dirs = [file.parent.name for file in list_data_files(filled, SALES_FINAL)]
    assert [partition_dirs.count(f"fecha={day(n)}") for n in (1, 2)] == [2, 1]
    assert_rows(filled.read(SALES_FINAL), [*HISTORY, *new_rows])


def test_upsert_detects_changes_to_and_from_null(spark, filled):
    for row in (*HISTORY[0][:4], None), HISTORY[0]:
        upsert(filled, SALES_FINAL, create_df(spark, SALES_FINAL, [row]), KEY_COLUMNS)
        assert_rows(filled.read(SALES_FINAL), [row, *HISTORY[1:]])


def test_upsert_creates_new_partitions_including_null(spark, warehouse):
    upsert(warehouse, SALES_FINAL, create_df(spark, SALES_FINAL, HISTORY), KEY_COLUMNS)
    assert_rows(warehouse.read(SALES_FINAL), HISTORY)
    assert_rows(warehouse.read(SALES_FINAL).filter("fecha IS NULL"), HISTORY[3:])


def test_upsert_recovers_idempotently_from_crash_during_file_moves(
    spark, filled, monkeypatch
):
    new_rows = [
        (date, "Norte", None, 5, 50.0) for date in (day(1), day(3), day(3), None)
    ]
    original_move_to = SharedPath.move_to

    def move_one_file_and_crash(file, target):
        original_move_to(file, target)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", move_one_file_and_crash)
        upsert(
            filled,
            SALES_FINAL,
            create_df(spark, SALES_FINAL, [CORRECTION, *new_rows]),
            KEY_COLUMNS,
        )
    for _ in range(2):
        filled.ensure(SALES_FINAL)
        assert_rows(filled.read(SALES_FINAL), [*CORRECTED_HISTORY, *new_rows])


def test_upsert_appends_rows_with_null_date(spark, filled):
    null_date_row = (None, "Sur", "Taco", 5, 50.0)
    upsert(
        filled, SALES_FINAL, create_df(spark, SALES_FINAL, [null_date_row]), KEY_COLUMNS
    )
    assert_rows(filled.read(SALES_FINAL), [*HISTORY, null_date_row])


def test_replace_by_key_replaces_matching_rows_including_null_keys(spark, filled):
    null_date_row = (None, "Sur", "Taco", 5, 50.0)
    replace_by_key(
        filled,
        SALES_FINAL,
        create_df(spark, SALES_FINAL, [CORRECTION, null_date_row]),
        KEY_COLUMNS,
    )
    assert_rows(filled.read(SALES_FINAL), [*CORRECTED_HISTORY[:3], null_date_row])


def test_rewrite_partitions_leaves_table_unchanged_on_compute_failure(filled):
    failing_df = filled.read(SALES_FINAL).withColumn(
        "total", F.raise_error(F.lit("no")).cast("double")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        filled.rewrite_partitions(SALES_FINAL, failing_df)
    filled.ensure(SALES_FINAL)
    assert_rows(filled.read(SALES_FINAL), HISTORY)


@pytest.mark.parametrize(
    "table", [SALES_FINAL, SALES_STAGING], ids=["partitioned", "plain"]
)
def test_replace_overwrites_entire_table_and_preserves_rows_on_failure(
    spark, warehouse, table
):
    warehouse.replace(table, create_df(spark, table, HISTORY))
    failing_col = (
        F.raise_error(F.col("id").cast("string")).cast("double").alias("total")
    )
    failing_df = (
        spark.range(1)
        .select(*map(F.lit, CORRECTION[:4]), failing_col)
        .toDF(*table.columns)
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(table, failing_df, clustered=True)
    assert_rows(warehouse.read(table), HISTORY)
    for rows in ([CORRECTION], []):
        warehouse.replace(table, create_df(spark, table, rows))
        assert_rows(warehouse.read(table), rows)


def test_replace_partition_with_empty_df_clears_partition(spark, filled):
    filled.replace_partition(SALES_FINAL, day(2), create_df(spark, SALES_FINAL, []))
    assert_rows(filled.read(SALES_FINAL), [HISTORY[0], HISTORY[3]])


def test_cleanup_drops_only_working_copy_databases(spark, awkward, filled):
    working_copies.drop_registered_databases(spark)
    with ScratchSpace(spark) as scratch:
        scratch_warehouse = Warehouse(spark, scratch.new_path("warehouse"))
    snapshot_warehouse = Snapshot(spark, awkward).warehouse(SALES_STAGING)
    reopened_warehouse = reopen_without_metastore(snapshot_warehouse)
    working_copies.drop_registered_databases(spark)
    warehouses = (scratch_warehouse, snapshot_warehouse, reopened_warehouse, filled)
    assert [wh for wh in warehouses if spark.catalog.databaseExists(wh.database)] == [
        filled
    ]


def test_restores_partition_lost_during_interrupted_swap(spark, filled, monkeypatch):
    def crash_between_delete_and_rename(*_, **__):
        for file in list_data_files(filled, SALES_FINAL):
            if file.parent.name == "fecha=2026-03-02":
                file.unlink()
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_insert", crash_between_delete_and_rename)
        upsert(
            filled,
            SALES_FINAL,
            create_df(spark, SALES_FINAL, [CORRECTION]),
            KEY_COLUMNS,
        )

    reopened_warehouse = reopen_without_metastore(filled)
    reopened_warehouse.ensure(SALES_FINAL)
    assert_rows(reopened_warehouse.read(SALES_FINAL), CORRECTED_HISTORY)

    upsert(
        reopened_warehouse,
        SALES_FINAL,
        create_df(spark, SALES_FINAL, [HISTORY[1]]),
        KEY_COLUMNS,
    )
    reopened_warehouse.ensure(SALES_FINAL)
    assert_rows(reopened_warehouse.read(SALES_FINAL), HISTORY)


def test_append_once_completes_partial_load_without_duplicates(
    spark, warehouse, monkeypatch
):
    warehouse.ensure(SALES_STAGING)
    df = create_df(spark, SALES_STAGING, HISTORY).repartitionByRange(4, "cantidad")
    original_move_to = SharedPath.move_to

    def move_one_file_and_crash(file, target):
        original_move_to(file, target)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", move_one_file_and_crash)
        warehouse.append_once(SALES_STAGING, df, "load-1")
    for _ in range(2):
        warehouse.append_once(SALES_STAGING, df, "load-1")
        assert_rows(warehouse.read(SALES_STAGING), HISTORY)
    warehouse.append_once(SALES_STAGING, df, "load-11")
    assert_rows(warehouse.read(SALES_STAGING), HISTORY * 2)


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "neighbour").touch()
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
