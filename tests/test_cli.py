"""End-to-end tests for the CLI workflows described in the README."""

from __future__ import annotations

import json
from pathlib import Path
from uuid import uuid4

import pytest

from comanda.cli import main
from tests.support import make_payload, write_files

HEADER = "Fecha,Tienda,Producto,Cantidad,Total\n"


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def run(spark, location):
    """Run each command in a fresh database to simulate a new session without a metastore."""

    def run_command(*args):
        main(
            [
                *map(str, args),
                "--warehouse",
                location,
                "--database",
                f"cli_{uuid4().hex}",
            ]
        )

    return run_command


@pytest.fixture
def answer(run, capsys):
    """Run the ``sql`` command and return its printed rows with spaces removed."""

    def query_rows(statement):
        capsys.readouterr()
        run("sql", statement)
        return [
            line.replace(" ", "") for line in capsys.readouterr().out.splitlines()[3:-2]
        ]

    return query_rows


def test_csv_ingestion_through_alerts_and_export(run, answer, tmp_path):
    sales_dir = write_files(
        tmp_path / "sales", {"a.csv": HEADER + "2026-03-02,Sur,Taco,50,21\n"}
    )
    stock_csv = (
        "fecha,tienda,producto,stock\n2026-03-02,Sur,Taco,3\n2026-03-03,Sur,Taco,4\n"
    )
    stock_dir = write_files(tmp_path / "stock", {"a.csv": stock_csv})

    run("stream-uploads", "sales", sales_dir, "--checkpoint", tmp_path / "tills")
    run(
        "stream-low-stock",
        stock_dir,
        "--checkpoint",
        tmp_path / "alerts",
        "--run-date",
        "2026-03-03",
    )
    run("import-csv", "inventory", stock_dir)
    run("star", "--run-date", "2026-03-03")
    run("export-sales")

    assert answer("SELECT stock, units_28d FROM low_stock_alerts") == ["|3|50|"]
    assert answer("SELECT file_name, count(*) FROM inventory_archive GROUP BY 1") == [
        "|a.csv|2|"
    ]
    assert answer("SELECT sale_id, tienda, day_of_week FROM sales_extract") == [
        "|1|Sur|2|"
    ]


def test_posted_events_through_validation_and_backfill(run, answer, tmp_path):
    input_dir = write_files(
        tmp_path / "posted",
        {"a.txt": "\n".join([make_payload(1), "{}", make_payload(2)])},
    )
    output_dir = tmp_path / "outgoing"
    format_args = ["--format", "text"]

    run(
        "stream-gate",
        input_dir,
        *format_args,
        "--outgoing",
        output_dir,
        "--checkpoint",
        tmp_path / "gate",
    )
    run("backfill", output_dir, *format_args)
    run("compact-deliveries")

    assert answer("SELECT * FROM vw_delivery_summary") == [
        "|2026-03-02|RECIBIDO|2|20.0|10.0|"
    ]
