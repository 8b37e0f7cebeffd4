"""Test the config-driven load job through the CLI. The malformed line is synthetic test data."""

from __future__ import annotations

import json

from starwright.cli import main
from tests.comparison import assert_rows
from tests.samples import write_lines

JOB_CONFIG = {
    "staging": [
        {
            "name": "raw_sales",
            "columns": {"shop": "string", "amount": "int"},
            "widths": {"shop": 3},
        }
    ],
    "tables": [
        {
            "name": "sales",
            "columns": {"shop": "string", "cents": "bigint"},
            "sql": "SELECT * FROM raw_sales",
        },
        {
            "name": "shops",
            "columns": {"shop": "string"},
            "sql": "SELECT DISTINCT shop FROM sales",
            "mode": "truncate",
        },
        {
            "name": "runs",
            "columns": {"number": "int"},
            "sql": "SELECT :load_run",
            "mode": "append_new",
        },
    ],
    "checks": [
        {
            "name": "no_refunds",
            "sql": "SELECT count_if(cents < 0) FROM sales",
            "expected": 0,
        },
        {"name": "one_shop", "sql": "SELECT count(*) FROM shops", "expected": 1},
    ],
}


def test_load_is_idempotent_saves_rejects_and_logs_all_failed_checks(
    spark, tmp_path, database, caplog
):
    (tmp_path / "load.json").write_text(json.dumps(JOB_CONFIG))

    def run_load(run_id: int, *lines: str) -> int:
        source = f"raw_sales={write_lines(tmp_path / f'in{run_id}/a.json', lines)}"
        path_args = [
            "--definition",
            str(tmp_path / "load.json"),
            "--source",
            source,
            "--output",
            str(tmp_path / "out"),
        ]
        return main(
            ["load", *path_args, "--database", database, "--load-run", str(run_id)]
        )

    assert run_load(1, '{"shop": "north", "amount": "5"}', '{"shop": ') == 0
    for _ in range(2):
        assert run_load(2, '{"amount": "much"}', '{"shop": "south", "amount": -1}') == 1
    assert "no_refunds" in caplog.text and "one_shop" in caplog.text
    assert_rows(spark.table(f"{database}.sales"), [("nor", 5, 1), ("sou", -1, 2)])
    assert_rows(spark.table(f"{database}.runs"), [(1,), (2,)])
    rejected = spark.read.parquet(
        str(tmp_path / "out/rejected/raw_sales_lines")
    ).select("load", "line_no", "reason")
    assert_rows(
        rejected, [(1, 2, "not one JSON object"), (2, 1, "amount is not a valid int")]
    )
