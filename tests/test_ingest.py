"""Test raw log parsing and ingestion. All lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import unix_seconds

from shoptide.jobs import ingest
from shoptide.session import settings
from shoptide.sources import logs
from shoptide.sources.logs import ORDER_LINES
from shoptide.sources.text import scan_lines
from shoptide.streaming.job import TEXT, StreamConfig, quarantine_output
from tests.awkward import write_table
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.events import table


def parse(spark, log_format, lines):
    return log_format.parse(
        table(spark, log_format.lines, *({"line": line} for line in lines))
    )


def make_order_create_lines(*order_ids: int) -> list[str]:
    return [f"{order_id},create,,1743500000" for order_id in order_ids]


def write_log(path: Path, lines: list[str], modified: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    os.utime(path, (modified, modified))


def read_loaded_order_ids(spark, output: Path) -> list[int]:
    rows = collect_sorted_rows(
        ORDER_LINES.events.load(spark, str(output)), "seq", "order_id"
    )
    assert len(dict(rows)) == len(rows)
    return [order_id for _, order_id in rows]


def test_behavior_line_rejection_reasons(spark):
    expected_reasons = {
        "1,2,3,pv,1743500000": None,
        "+1,-2,003,,+1743500000,extra,fields": None,
        "-9223372036854775808,2,2147483647,pv,4102444800": None,
        "": "too_few_fields",
        "x,2,3,pv": "too_few_fields",
        "9223372036854775808,2,3,pv,1743500000": "bad_id",
        "1,2,2147483648,pv,1743500000": "bad_id",
        " 1,2,3,pv,never": "bad_id",
        "1,2,3,pv,": "bad_time",
        "1,2,3,pv,0": "bad_time",
        "1,2,3,pv,1743500000000": "bad_time",
        "1,2,3,pv,1743500000.0": "bad_time",
        "1,2,3,pv,1743500000\n": "bad_time",
        "1,2,3,pv,１７４３": "bad_time",
    }

    assert (
        dict(
            collect_sorted_rows(
                parse(spark, logs.BEHAVIOR_LINES, expected_reasons), "line", "reason"
            )
        )
        == expected_reasons
    )


def test_empty_field_parses_as_empty_string(spark):
    assert collect_sorted_rows(
        parse(spark, ORDER_LINES, make_order_create_lines(1)), "tx_id", "reason"
    ) == [("", None)]


@pytest.mark.parametrize(
    "zone, seconds", [("UTC", 1704067205), ("Asia/Shanghai", 1704038405)]
)
def test_access_log_uses_configured_time_zone_and_ignores_logged_offset(
    spark, zone, seconds
):
    parsed_df = parse(
        spark,
        logs.access_log_format(zone),
        ["192.0.2.1  - 01/01/2024:00:00:05 +0500 GET /a b"],
    )

    assert collect_sorted_rows(
        parsed_df.select(unix_seconds("event_time"), "user_id", "url")
    ) == [(seconds, "", "/a")]


def test_filters_do_not_duplicate_split_in_physical_plan(spark, awkward_dir):
    log_format = logs.BEHAVIOR_LINES
    views = log_format.accepted(
        log_format.parse(log_format.lines.load(spark, awkward_dir))
    ).filter("behavior = 'pv'")

    assert get_physical_plan(views).count("split(") == 1


def test_table_ingest_is_incremental_and_idempotent(spark, tmp_path):
    lines = [
        {"seq": seq, "line": line}
        for seq, line in enumerate(
            [*make_order_create_lines(1), "junk", *make_order_create_lines(1, 2)]
        )
    ]
    for name, source_rows in (("a", lines[:3]), ("b", lines[:3]), ("c", lines)):
        write_table(tmp_path / name, ORDER_LINES.lines, source_rows)
        ingest.ingest(spark, ORDER_LINES, str(tmp_path / name), str(tmp_path / "out"))

    assert read_loaded_order_ids(spark, tmp_path / "out") == [1, 1, 2]
    rejected_df = quarantine_output(ORDER_LINES).read(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(rejected_df) == [(1, "junk", "too_few_fields")]


def test_text_ingest_preserves_line_order_for_any_partition_size(spark, tmp_path):
    source = tmp_path / "logs"
    output = tmp_path / "out"

    def run_ingest(max_partition_bytes: int) -> None:
        spark_conf = {
            "spark.sql.files.maxPartitionBytes": max_partition_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
        with settings(spark, spark_conf):
            ingest.ingest(spark, ORDER_LINES, str(source), str(output), TEXT)

    write_log(
        source / "z first.log", make_order_create_lines(*range(200)), modified=1_000
    )
    write_log(
        source / "a.log.gz",
        ["junk", *make_order_create_lines(*range(201, 300))],
        modified=2_000,
    )
    run_ingest(1_000)
    write_log(
        source / "z first.log", make_order_create_lines(*range(201)), modified=3_000
    )
    write_log(
        source / "next" / "b.log", make_order_create_lines(300, 300), modified=4_000
    )
    run_ingest(1_700)

    assert read_loaded_order_ids(spark, output) == [*range(301), 300]
    assert collect_sorted_rows(
        quarantine_output(ORDER_LINES).read(spark, str(output)), "line"
    ) == [("junk",)]


def test_streaming_ingest_resumes_after_batch_load(spark, tmp_path):
    source = tmp_path / "logs"
    output = tmp_path / "out"
    config = StreamConfig(
        str(source), str(output), str(tmp_path / "checkpoint"), source_format=TEXT
    )
    write_log(source / "1.log", make_order_create_lines(1, 2), modified=1_000)
    ingest.ingest(spark, ORDER_LINES, str(source), str(output), TEXT)
    for order_id in (3, 4):
        write_log(
            source / f"{order_id}.log",
            make_order_create_lines(order_id),
            modified=1_000 + order_id,
        )
        ingest.ingest_stream(spark, ORDER_LINES, config)

    assert read_loaded_order_ids(spark, output) == [1, 2, 3, 4]


def test_streaming_ingest_matches_batch_ingest(spark, awkward_dir, tmp_path):
    source = ORDER_LINES.lines.path(awkward_dir)
    batch_df = ingest.ingest(spark, ORDER_LINES, source, str(tmp_path / "batch"))
    ingest.ingest_stream(
        spark, ORDER_LINES, StreamConfig(source, str(tmp_path), str(tmp_path / "cp"))
    )

    assert collect_sorted_rows(
        ORDER_LINES.events.load(spark, str(tmp_path))
    ) == collect_sorted_rows(batch_df)


def test_selecting_only_line_column_skips_python_evaluation(spark, tmp_path):
    write_log(tmp_path / "a.log", ["one", "", "three"], modified=1_000)
    lines = scan_lines(spark, str(tmp_path))

    assert "Python" not in get_physical_plan(lines.select("line"))
    assert [row.line for row in lines.orderBy("seq").collect()] == ["one", "", "three"]
