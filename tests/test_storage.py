"""Tests for storage layers, external tables and scratch storage."""

from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.sql.types import IntegerType, StringType

from meterlake.reports.queries import scratch_table_name
from meterlake.schema import build_schema
from meterlake.sources.catalog import ExternalTable
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize, scratch_path
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.faults import SimulatedJobFailure, stop_at_move

NOTES_SCHEMA = build_schema(note=StringType(), year=IntegerType(), month=IntegerType())
INITIAL_ROWS = [
    ("stray", 2009, 1),
    ("old", 2025, 1),
    ("other", 2025, 2),
    ("undated", None, None),
]


def make_notes_df(spark, rows):
    return make_df(
        spark, [dict(zip(NOTES_SCHEMA.fieldNames(), row)) for row in rows], NOTES_SCHEMA
    )


def make_populated_layer(spark, path):
    layer = Layer(spark, str(path), NOTES_SCHEMA, ["year", "month"])
    layer.overwrite(make_notes_df(spark, INITIAL_ROWS))
    return layer


def test_replace_modifies_only_target_partitions(spark, tmp_path):
    layer = make_populated_layer(spark, tmp_path / "layer")
    untouched_files = (
        layer.read(["year=2025/month=2"]).select("_metadata.file_path").collect()
    )

    layer.replace(
        make_notes_df(spark, [("new", 2025, 1)]),
        ["year=2025/month=1", "year=2009/month=1", "year=1990/month=5"],
    )

    assert_same_rows(layer.read(), [("new", 2025, 1), *INITIAL_ROWS[2:]])
    assert (
        layer.read(["year=2025/month=2"]).select("_metadata.file_path").collect()
        == untouched_files
    )
    assert not (tmp_path / "layer" / "year=2009").exists()
    assert len(list(tmp_path.glob("layer.work/done-*/old/*/*/*.parquet"))) == 2


def test_replace_rejects_rows_outside_target_partitions(spark, tmp_path):
    layer = make_populated_layer(spark, tmp_path / "layer")
    with pytest.raises(ValueError, match="year=2025/month=2"):
        layer.replace(make_notes_df(spark, [("new", 2025, 2)]), ["year=2025/month=1"])
    assert_same_rows(layer.read(), INITIAL_ROWS)


def test_overwrite_preserves_unmanaged_files(spark, tmp_path):
    layer = make_populated_layer(spark, tmp_path / "layer")
    (tmp_path / "layer" / "_owner.txt").write_text("data team")
    layer.overwrite(make_notes_df(spark, []))
    assert layer.read().count() == 0
    assert (tmp_path / "layer" / "_owner.txt").exists()


def test_upsert_updates_null_partition(spark, tmp_path):
    layer = make_populated_layer(spark, tmp_path / "layer")
    layer.upsert(
        make_notes_df(spark, [("newer", None, None)]), lambda _, updates_df: updates_df
    )
    assert_same_rows(layer.read(), [*INITIAL_ROWS[:3], ("newer", None, None)])


@pytest.mark.parametrize("change", ["append", "replace", "overwrite"])
def test_write_is_atomic_when_any_rename_fails(spark, tmp_path, change):
    new_rows = [("new", 2025, 1), ("newest", 2026, 1)]
    extra_args = (
        [["year=2025/month=1", "year=2026/month=1", "year=2009/month=1"]]
        if change == "replace"
        else []
    )
    expected_rows = {
        "append": INITIAL_ROWS,
        "replace": INITIAL_ROWS[2:],
        "overwrite": [],
    }[change] + new_rows
    for move_index in count():
        layer = make_populated_layer(spark, tmp_path / f"layer-{move_index}")
        try:
            with stop_at_move(move_index):
                getattr(layer, change)(make_notes_df(spark, new_rows), *extra_args)
            break
        except SimulatedJobFailure:
            assert_same_rows(
                layer.read(), expected_rows if move_index else INITIAL_ROWS
            )
    assert move_index >= 4
    assert_same_rows(layer.read(), expected_rows)


def test_replace_revises_outdated_rows_atomically(spark, tmp_path):
    def uppercase_notes(outdated_df):
        return outdated_df.selectExpr("upper(note) AS note", "year", "month")

    expected_rows = [INITIAL_ROWS[0], ("OLD", 2025, 1), *INITIAL_ROWS[2:]]
    for move_index in count():
        layer = make_populated_layer(spark, tmp_path / f"layer-{move_index}")
        flagged_df = layer.read().selectExpr(
            "*", "year = 2025 AND month = 1 AS is_outdated"
        )
        try:
            with stop_at_move(move_index):
                layer.replace(flagged_df, layer.partitions(), revise=uppercase_notes)
            break
        except SimulatedJobFailure:
            assert_same_rows(
                layer.read(),
                expected_rows if layer.has_pending_change() else INITIAL_ROWS,
            )
    assert_same_rows(layer.read(), expected_rows)
    assert not list(tmp_path.glob(f"layer-{move_index}.work/draft-*"))


def test_table_read_after_interrupted_write_is_consistent_and_renames_nothing(
    spark, tmp_path
):
    new_rows = [("new", 2025, 1), ("newest", 2026, 1)]
    target_partitions = ["year=2025/month=1", "year=2026/month=1", "year=2009/month=1"]
    for move_index in range(1, 7):
        table = ExternalTable(
            scratch_table_name(),
            make_populated_layer(spark, tmp_path / f"layer-{move_index}"),
        )
        table.register()
        assert table.read().count() == len(INITIAL_ROWS)
        with stop_at_move(move_index), pytest.raises(SimulatedJobFailure):
            table.layer.replace(make_notes_df(spark, new_rows), target_partitions)
        with stop_at_move():
            assert_same_rows(table.read(), INITIAL_ROWS[2:] + new_rows)
        table.sync_partitions()
        assert_same_rows(spark.table(table.name), INITIAL_ROWS[2:] + new_rows)


def test_register_is_idempotent_and_drop_preserves_data_files(spark, tmp_path):
    table = ExternalTable(
        scratch_table_name(), make_populated_layer(spark, tmp_path / "it's a layer")
    )
    table.register()
    inventory = table.partition_inventory().collect()
    assert ("year=2025/month=1", 2025, 1, 1) in inventory and len(inventory) == 4

    table.register()
    assert_same_rows(table.partition_inventory(), inventory)
    table.drop()
    assert not spark.catalog.tableExists(table.name)
    table.register()
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_register_raises_if_table_exists_at_different_location(spark, tmp_path):
    table_name = scratch_table_name()
    ExternalTable(table_name, make_populated_layer(spark, tmp_path / "one")).register()
    with pytest.raises(ValueError, match="already exists"):
        ExternalTable(
            table_name, make_populated_layer(spark, tmp_path / "two")
        ).register()


def test_rejects_sql_injection_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="not a table name"):
        ExternalTable(
            "rides; DROP TABLE zones",
            Layer(spark, str(tmp_path), NOTES_SCHEMA, ["year"]),
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")
