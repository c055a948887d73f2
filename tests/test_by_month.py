"""Deduplication by pickup month: correctness, partition balance and shuffle cost."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from meterlake.cleaning.transform import count_by_file, process_by_month
from meterlake.operators import by_month
from meterlake.operators.by_month import MonthSizes, first_per_ride_by_month
from meterlake.schema import RIDE_KEY
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import read_rides
from tests.builders import make_df, ride
from tests.compare import assert_same_rows

ROW_COUNT = 24_000


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(by_month, "MAX_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr(by_month, "SAMPLED_SHARE", 0.1)


def make_rides_from_key_expr(spark, key_expr: str):
    """Build rides keyed by the SQL expression `key_expr`. Equal values are duplicates; even values fall in January."""
    month_expr = "IF(number % 2 = 0, 1, number DIV 2 % 11 + 2)"
    pickup_expr = f"timestampadd(SECOND, number, make_timestamp_ntz(2025, int({month_expr}), 1, 0, 0, 0))"
    other_key_exprs = (f"1L AS {name}" for name in RIDE_KEY if name != "pickup_ts")
    keyed_df = spark.range(ROW_COUNT).selectExpr(
        "id AS row_id", f"{key_expr} AS number"
    )
    return materialize(
        keyed_df.selectExpr("*", f"{pickup_expr} AS pickup_ts", *other_key_exprs),
        "rides",
    )


def count_shuffles(df, capsys) -> int:
    df.explain()
    return capsys.readouterr().out.count("Exchange")


def test_skewed_month_is_partitioned_evenly_in_one_shuffle(spark, small_tasks, capsys):
    result = first_per_ride_by_month(
        make_rides_from_key_expr(spark, "id DIV 2"), ["row_id"]
    )
    assert count_shuffles(result, capsys) == 1

    rows = result.selectExpr(
        "row_id", "month(pickup_ts) AS month", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.row_id for row in rows) == list(range(0, ROW_COUNT, 2))
    rides_per_task = Counter(row.task for row in rows)
    assert len(rides_per_task) == 24 and max(rides_per_task.values()) < 600
    assert len({(row.task, row.month) for row in rows}) < 24 + 12


def test_rejected_rows_and_shared_pickup_times_need_no_extra_shuffle(
    spark, small_tasks, capsys
):
    rows = [ride(i, vendor_id=i) for i in range(3_000)]
    rows += [ride(-i, pickup_ts=None) for i in range(1, 3_000)]
    result = process_by_month(materialize(make_df(spark, rows), "rides"))
    assert count_shuffles(result, capsys) == 1 and result.count() == 3_000


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, small_tasks, capsys):
    result = first_per_ride_by_month(
        make_rides_from_key_expr(spark, "IF(id % 3 = 0, 0, id)"), ["row_id"]
    )
    result.explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]
    assert sorted(row.row_id for row in result.collect()) == [
        n for n in range(ROW_COUNT) if n % 3 or not n
    ]


@pytest.mark.parametrize("sized_by", ["true", "month(pickup_ts) = 3", "false"])
def test_edge_case_deduplication_is_independent_of_size_estimates(
    spark, odd_dir, monkeypatch, sized_by
):
    monkeypatch.setattr(by_month, "MAX_ROWS_PER_TASK", 100)
    raw_df = read_rides(spark, odd_dir)
    row_ids_by_key = defaultdict(list)
    for row in raw_df.collect():
        row_ids_by_key[tuple(row[name] for name in RIDE_KEY)].append(row.row_id)

    result = first_per_ride_by_month(
        raw_df, ["row_id"], MonthSizes.of(raw_df.where(sized_by))
    )
    assert_same_rows(
        result.select("row_id"),
        [(min(row_ids),) for row_ids in row_ids_by_key.values()],
    )


def test_per_file_counts_detect_hot_key_spread_across_files(spark, small_tasks):
    rows = [ride(i, file_month=date(2025, i % 12 + 1, 1)) for i in range(1_200)]
    raw_df = materialize(make_df(spark, rows), "rides")
    sizes = MonthSizes.from_counts(count_by_file(raw_df))
    assert sizes.frequent_rides and sizes == MonthSizes.of(raw_df)
