from __future__ import annotations

import pytest

from shoptide import cli
from shoptide.jobs import rankings, warehouse
from shoptide.plans.catalog import QUERIES
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.events import START_SECONDS, to_epoch_ms


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture
def log_folder(tmp_path):
    """Create a log directory with three synthetic page views and one malformed line."""
    (tmp_path / "logs").mkdir()
    lines = [
        f"1,7,1,pv,{START_SECONDS}",
        f"2,7,1,pv,{START_SECONDS + 1}",
        "junk",
        f"2,5,1,pv,{START_SECONDS + 2}",
    ]
    (tmp_path / "logs" / "behavior.log").write_text("\n".join(lines))
    return tmp_path / "logs"


def test_list_describes_every_query_and_job(capsys):
    cli.main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]

    assert [name for name, _ in entries] == [*QUERIES, *cli.LIVE_JOBS]


def test_ingest_query_merge_and_stream_end_to_end(spark, run, log_folder, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    events_path = data_dir / "user_behavior.parquet"
    run(
        "ingest",
        "user_behavior",
        "--source",
        log_folder,
        "--source-format",
        "text",
        "--output",
        data_dir,
    )

    run(
        "query",
        "hourly_traffic",
        "--data",
        data_dir,
        "--output",
        output_dir / "reports",
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir / "reports"))) == [
        (to_epoch_ms(3600), 3, 2, "hourly_traffic")
    ]

    run(
        "merge",
        "item_counts",
        "--source",
        events_path,
        "--table",
        output_dir / "counts",
    )
    counts = warehouse.item_counts_table(spark, str(output_dir / "counts")).read()
    assert collect_sorted_rows(counts, "item_id", "views") == [(5, 1), (7, 2)]

    io_args = [
        "--source",
        events_path,
        "--source-format",
        "events",
        "--output",
        output_dir,
        "--checkpoint",
        output_dir / "cp",
    ]
    run(
        "stream",
        "hot_items",
        *io_args,
        "--end-of-input",
        "--set",
        "n=1",
        "--set",
        "slide=1 hour",
    )
    assert collect_sorted_rows(rankings.HOT_ITEMS.read(spark, str(output_dir))) == [
        (to_epoch_ms(3600), 7, 2, 1)
    ]


def test_stored_reports_can_be_refreshed(spark, run, awkward_dir, tmp_path, capsys):
    for report in ("dashboard", "new_visitors"):
        run("refresh", report, "--data", awkward_dir, "--table", tmp_path / report)

    dashboard = warehouse.dashboard_table(spark, str(tmp_path / "dashboard")).read()
    assert_matches_sql(dashboard, connect(awkward_dir), QUERIES["hourly_dashboard"].sql)
    assert "|2025-04-02|" in capsys.readouterr().out
