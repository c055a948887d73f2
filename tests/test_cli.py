"""End-to-end CLI tests, from argument parsing to exit status."""

from itertools import count

import pytest

from meterlake.cli import COMMANDS, execute, parse_arguments
from meterlake.reports.queries import scratch_table_name
from meterlake.schema import RAW_RIDES_SCHEMA, RIDE_UPDATES_SCHEMA
from tests.builders import (
    NOON,
    to_parquet_bytes,
    published,
    ride,
    update,
    corrupt_page_header,
    write_rows,
)

RIDES = [ride(), ride(), ride(at=NOON.replace(month=5), passenger_count=None)]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "trips_2025-03.parquet").write_bytes(
        to_parquet_bytes(published(RIDES))
    )
    return landing_dir


@pytest.fixture
def table():
    return scratch_table_name()


@pytest.fixture
def command(spark, tmp_path, table):
    def run(*args):
        lake_args = "--lake", str(tmp_path / "lake"), "--table", table
        return execute(spark, parse_arguments([*map(str, args), *lake_args]))

    return run


@pytest.fixture
def rows_from(spark, tmp_path):
    """Run a command that does not require a lake and return the selected columns of its output."""
    output_ids = count()

    def run(columns, *args, status=0):
        output_path = str(tmp_path / f"output-{next(output_ids)}")
        assert (
            execute(spark, parse_arguments([*map(str, args), "--output", output_path]))
            == status
        )
        return {
            tuple(row)
            for row in spark.read.parquet(output_path)
            .select(*columns.split())
            .collect()
        }

    return run


def test_run_prints_reports_using_selected_rules(
    spark, command, landing, table, capsys, caplog
):
    assert (
        command(
            "run",
            "--landing",
            landing,
            "--rules",
            "as_coded",
            "--month-in-name",
            r"_(\d{4}-\d\d)",
        )
        == 0
    )
    assert capsys.readouterr().out.count("Rides by") == 5
    assert "2025-04 is missing" in caplog.text and "2025-03 is" not in caplog.text
    assert spark.table(table).count() == 1


def test_run_logs_failed_step(command, tmp_path, caplog):
    assert command("run", "--landing", tmp_path / "nowhere") == 1
    assert "stopped at the step 'check landing'" in caplog.text


def test_pipeline_steps_run_individually(
    spark, command, landing, table, tmp_path, capsys
):
    (landing / "broken.parquet").write_bytes(b"")
    assert command("ingest", "--landing", landing) == 1
    assert command("watch", "--landing", landing) == 0
    assert [
        command(step) for step in ("profile", "transform", "register", "compact")
    ] == [0] * 4
    assert "pickup_year=2025/pickup_month=5" in capsys.readouterr().out
    assert spark.table(table).count() == 2

    write_rows(
        tmp_path / "updates.parquet",
        [update(1, "delete", RIDES[2])],
        RIDE_UPDATES_SCHEMA,
    )
    assert command("merge", "--updates", tmp_path / "updates.parquet") == 0
    assert command("report") == 0
    assert spark.table(table).count() == 1


def test_sql_with_source_column_names_then_analyse_and_verify(
    spark, command, landing, table, tmp_path
):
    def run_and_collect(*args):
        assert command(*args, "--output", tmp_path / args[0]) == 0
        return [
            tuple(row) for row in spark.read.parquet(str(tmp_path / args[0])).collect()
        ]

    assert command("run", "--landing", landing) == 0
    statement = f"""
        SELECT PULocationID, pickup_time_of_day, HOUR(tpep_pickup_datetime) AS hour, trip_duration_minutes
        FROM {table}_trips WHERE pickup_year = 2025 AND pickup_month = 5"""
    assert run_and_collect("sql", statement, "--view", f"{table}_trips") == [
        (1, "afternoon", 12, 10.0)
    ]
    assert run_and_collect("analyse", "removal_audit") == [(3, 0, 0, 0, 0, 0, 1, 2)]
    assert run_and_collect("verify", "--landing", landing) == []


def test_landing_directory_commands(rows_from, landing, tmp_path):
    def run_audit(columns, audit_name, status=0):
        return rows_from(
            columns, "audit", audit_name, "--landing", landing, status=status
        )

    assert run_audit("status row_count", "completeness", status=1) == {
        ("complete", 3),
        ("missing", 0),
    }
    assert run_audit("kind copy_of", "inventory") == {("data", None)}
    assert run_audit("row_count", "latency") == {(3,)}
    assert run_audit("codecs needs_rewrite", "codecs") == {("zstd", True)}
    assert ("VendorID", "vendor_id") in run_audit("stored_name ride_column", "schemas")
    for action in ("rewritten", "skipped"):
        assert rows_from(
            "action", "recompress", "--landing", landing, "--store", tmp_path / "store"
        ) == {(action,)}
    metrics = rows_from("metric column_name value", "explore", "--landing", landing)
    assert (
        len(metrics) == 86
        and {("duplicates", "*", 1.0), ("nulls", "VendorID", 0.0)} < metrics
    )


def test_corrupt_page_is_reported_in_audits_and_exit_status(
    rows_from, command, landing, tmp_path
):
    (landing / "damaged.parquet").write_bytes(
        corrupt_page_header(to_parquet_bytes(published(RIDES)))
    )
    assert rows_from("readable", "audit", "codecs", "--landing", landing) == {
        (True,),
        (False,),
    }
    assert ("failed",) in rows_from(
        "action", "recompress", "--landing", landing, "--store", tmp_path, status=1
    )
    assert command("verify", "--landing", landing) == 1


def test_ingest_lists_all_raw_layer_files(spark, command, landing, tmp_path, capsys):
    parquet_bytes = to_parquet_bytes(published(RIDES[:1]))
    for i in range(420):
        (landing / f"more {i}.parquet").write_bytes(parquet_bytes)
    assert command("ingest", "--landing", landing) == 0
    assert capsys.readouterr().out.count(".parquet") == 421
    assert (
        command("ingest", "--landing", landing, "--output", tmp_path / "listing") == 0
    )
    assert spark.read.parquet(str(tmp_path / "listing")).count() == 421


def test_raw_table_commands(spark, rows_from, tmp_path):
    raw_path = tmp_path / "raw.parquet"
    reissued_path = tmp_path / "reissued.parquet"
    write_rows(
        raw_path,
        [ride(1), ride(2), ride(3, NOON.replace(month=5), fare_amount=-1.0)],
        RAW_RIDES_SCHEMA,
    )
    write_rows(reissued_path, [ride(1, total_amount=12.0)], RAW_RIDES_SCHEMA)
    path_args = "--raw", raw_path, "--store", tmp_path / "store"

    assert ("duplicates", 1.0) in rows_from(
        "metric value", "describe", raw_path, "--key", "pickup_ts", "absent"
    )
    assert rows_from("value_count", "summarise", *path_args) == {(2,), (3,)}
    assert rows_from("verdict published_rows", "gate", *path_args) == {
        ("publish", 2),
        ("hold", 0),
    }
    assert rows_from("reasons count", "quarantine", *path_args) == {
        (None, 1),
        ("duplicate", 1),
        ("fare", 1),
    }
    assert rows_from("pickup_month processed_rows", "build", *path_args) == {
        (3, 1),
        (5, 0),
    }
    assert rows_from("added_rides skipped_rows", "load", *path_args) == {(0, 2)}
    assert rows_from(
        "added_rides skipped_rows",
        "load",
        "--raw",
        raw_path,
        "--store",
        tmp_path / "new",
    ) == {(1, 1)}
    assert rows_from(
        "changed_columns", "reload", *path_args, "--reissued", reissued_path
    ) == {("total_amount",)}
    assert spark.read.parquet(str(tmp_path / "store/processed")).select(
        "total_amount"
    ).collect() == [(12.0,)]


@pytest.mark.parametrize(
    "folder, rows",
    [("processed", 2), ("zone_activity/slots", 2), ("quality", 8), ("corrections", 2)],
)
def test_streams_write_to_target_table(spark, tmp_path, folder, rows):
    feed_rows = [
        update(update_id, "upsert", row) for update_id, row in enumerate(RIDES)
    ]
    write_rows(
        tmp_path / "feed/first.parquet",
        feed_rows,
        RIDE_UPDATES_SCHEMA if folder == "corrections" else RAW_RIDES_SCHEMA,
    )
    path_args = "--feed", str(tmp_path / "feed"), "--store", str(tmp_path / "store")
    assert (
        execute(spark, parse_arguments(["stream", folder.split("/")[0], *path_args]))
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "store" / folder)).count() == rows


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit):
        parse_arguments([name, "--help"])
    assert COMMANDS[name].action.__doc__.split()[0] in capsys.readouterr().out


def test_named_query_writes_its_result(spark, sample_dir, tmp_path):
    options = parse_arguments(
        [
            "query",
            "reports.rides_by_hour",
            sample_dir,
            "--output",
            str(tmp_path / "hours"),
        ]
    )
    assert execute(spark, options) == 0
    assert spark.read.parquet(str(tmp_path / "hours")).count() == 24


def test_unknown_query_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["query", "reports.nothing", "anywhere"])
    assert "there is no query" in capsys.readouterr().err
