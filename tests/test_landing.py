"""Test the landing jobs against a brute-force read of each file. Corrupt files are synthetic test data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake import plain_sql
from meterlake.landing import queries, scan
from meterlake.landing.audits import verify_raw_layer
from meterlake.landing.folder import (
    LISTING_SCHEMA,
    Workload,
    write_missing_files,
    list_folder,
)
from meterlake.landing.ingest import IncompleteIngestError, ingest, load_files
from meterlake.landing.inspection import InspectionDepth, inspect_listing
from meterlake.landing.raw_layer import RawLayer
from meterlake.landing.recompress import recompress
from meterlake.landing.scan import scan_folder
from meterlake.profiling.queries import profile_landed_files
from meterlake.schema import LANDING_FILES_SCHEMA, SOURCE_COLUMN_NAMES, RIDE_KEY
from meterlake.sources.tables import read_landing_files
from tests.builders import (
    NOON,
    make_df,
    to_parquet_bytes,
    published,
    cast_column,
    ride,
    corrupt_page_header,
)
from tests.compare import assert_same_rows, fetch_sql_rows
from tests.faults import SimulatedJobFailure, one_failed_read, stop_at_move
from tests.landed import all_files, write_landed_rides_table, read_data_files

THREE_RIDES = published(ride(fare_amount=fare) for fare in (1.0, 2.0, 3.0))


def make_landing_listing(spark, folder, **contents):
    folder.mkdir(exist_ok=True)
    for name, data in contents.items():
        (folder / f"{name}.parquet").write_bytes(data)
    return list_folder(spark, str(folder))


def test_completeness(spark, data_dir, caplog):
    files, expected = read_data_files(data_dir), []
    for month in range(1, 13):
        month_files = [
            file
            for file in files
            if file.file_name.startswith(f"rides_2025-{month:02}")
        ]
        readable_count = sum(file.readable for file in month_files)
        status = (
            "missing"
            if not month_files
            else (
                "failed"
                if not readable_count
                else "partial" if readable_count < len(month_files) else "complete"
            )
        )
        expected.append(
            (
                date(2025, month, 1),
                len(month_files),
                readable_count,
                sum(len(file.records) for file in month_files),
                status,
            )
        )
    assert_same_rows(queries.landing_completeness(spark, data_dir), expected)
    assert all(file.file_name in caplog.text for file in files if not file.readable)


def test_inventory(spark, data_dir):
    first_file_by_content, expected = {}, []
    for file in sorted(
        all_files(data_dir), key=lambda file: (file.landed_at, file.file_name.encode())
    ):
        kind_by_status = {"failed": "unreadable", "empty": "empty", "ingested": "data"}
        kind = kind_by_status[file.status] if file.is_data_file else "other"
        pickups = [
            record["pickup_ts"]
            for record in file.records
            if record["pickup_ts"] and kind == "data"
        ]
        original = (
            first_file_by_content.setdefault(file.file_data, file)
            if kind == "data"
            else file
        )
        expected.append(
            (
                file.file_name,
                len(file.file_data),
                kind,
                len(file.records) if kind in ("data", "empty") else None,
                min(pickups, default=None),
                max(pickups, default=None),
                None if original is file else original.file_name,
            )
        )
    assert_same_rows(queries.landing_inventory(spark, data_dir), expected)


def test_latency(spark, data_dir):
    latencies_by_month = defaultdict(list)
    for file in read_data_files(data_dir):
        if file.file_month and file.records:
            month_end = (file.file_month + timedelta(days=31)).replace(
                day=1
            ) - timedelta(days=1)
            latencies_by_month[file.file_month] += [
                (file.landed_at.date() - month_end).days
            ] * len(file.records)
    expected = [
        (
            month,
            len(days),
            *(
                sorted(days)[max(math.ceil(quantile * len(days)) - 1, 0)]
                for quantile in (0, 0.5, 0.95, 1)
            ),
        )
        for month, days in latencies_by_month.items()
    ]
    assert_same_rows(queries.landing_latency(spark, data_dir), expected)


def test_file_contribution(spark, data_dir, tmp_path):
    validation_sql = (
        f"SELECT {plain_sql.statement('passes_rules')} FROM rides ORDER BY row_id"
    )
    validation_results = iter(
        fetch_sql_rows(write_landed_rides_table(data_dir, tmp_path), validation_sql)
    )
    seen_keys, expected = set(), []
    for file in read_data_files(data_dir):
        valid_keys = [
            tuple(record[name] for name in RIDE_KEY)
            for record in file.records
            if next(validation_results)[0]
        ]
        distinct_keys = set(valid_keys)
        row_count = len(file.records)
        if row_count:
            seen_count = len(distinct_keys & seen_keys)
            new_count = len(distinct_keys - seen_keys)
            expected.append(
                (
                    file.file_name,
                    row_count,
                    row_count - len(valid_keys),
                    len(valid_keys) - len(distinct_keys),
                    seen_count,
                    new_count,
                )
            )
        seen_keys |= distinct_keys
    assert_same_rows(queries.landed_file_contribution(spark, data_dir), expected)


def test_codec_audit(spark, data_dir):
    def get_expected_audit(file):
        if not file.readable:
            return False, None, None, None, None
        row_groups = file.codecs()
        codecs = {codec for group in row_groups for codec in group}
        first_codec = row_groups[0][0] if row_groups else None
        return (
            True,
            len(row_groups),
            first_codec,
            ",".join(sorted(codecs)) or None,
            bool(codecs - {"snappy"}),
        )

    expected = [
        (file.file_name, *get_expected_audit(file))
        for file in read_data_files(data_dir)
    ]
    assert_same_rows(queries.codec_audit(spark, data_dir), expected)


def test_schema_drift(spark, data_dir):
    spark_types = {
        "int32": "int",
        "int64": "bigint",
        "double": "double",
        "string": "string",
        "timestamp[us]": "timestamp",
    }
    ride_columns = {
        source_name.lower(): name for name, source_name in SOURCE_COLUMN_NAMES.items()
    }
    tables = [file.table for file in read_data_files(data_dir) if file.readable]
    file_counts, record_counts = Counter(), Counter()
    for table in tables:
        for field in table.schema:
            column = field.name, spark_types.get(str(field.type), "other")
            file_counts[column] += 1
            record_counts[column] += table.num_rows

    def count_files_missing_column(name):
        return sum(
            name.lower() not in map(str.lower, table.column_names) for table in tables
        )

    expected = [
        (
            name,
            dtype,
            ride_columns.get(name.lower()),
            file_count,
            record_counts[name, dtype],
            count_files_missing_column(name),
        )
        for (name, dtype), file_count in file_counts.items()
    ]
    assert_same_rows(queries.schema_drift_report(spark, data_dir), expected)


def test_scan_returns_every_record_unchanged(spark, data_dir, caplog):
    files = read_data_files(data_dir)
    expected = [
        (file.file_name, record_no, *row.values())
        for file in files
        for record_no, row in enumerate(file.records)
    ]
    assert_same_rows(queries.scan_landed_rides(spark, data_dir), expected)
    assert all(file.file_name in caplog.text for file in files if not file.readable)


def test_scan_reads_files_in_batches(spark, tmp_path, monkeypatch):
    make_landing_listing(
        spark,
        tmp_path / "landing",
        **dict.fromkeys("abcde", to_parquet_bytes(THREE_RIDES)),
    )
    read_records, batch_sizes = scan.read_records, []

    def read_records_spy(session, paths):
        batch_sizes.append(len(paths))
        return read_records(session, paths)

    monkeypatch.setattr(scan, "read_records", read_records_spy)
    records = scan_folder(spark, str(tmp_path / "landing"), files_per_load=2)
    expected = [
        (f"{name}.parquet", record_no, record_no + 1.0)
        for name in "abcde"
        for record_no in range(3)
    ]
    assert_same_rows(records.select("file_name", "record_no", "fare_amount"), expected)
    assert batch_sizes == [2, 2, 1]


def test_profile_landed_files(spark, data_dir, tmp_path):
    profile_rows = fetch_sql_rows(
        write_landed_rides_table(data_dir, tmp_path),
        plain_sql.statement("profile_raw_layer"),
    )
    expected = [
        (metric, SOURCE_COLUMN_NAMES.get(name, name), value)
        for metric, name, value in profile_rows
    ]
    assert len(expected) == 86
    assert_same_rows(profile_landed_files(spark, data_dir), expected)


def test_codec_rewrite(spark, data_dir):
    def get_expected_outcome(file):
        if not file.readable:
            return "failed", None, None
        is_snappy = all(codec == "snappy" for group in file.codecs() for codec in group)
        return (
            "skipped" if is_snappy else "rewritten",
            len(file.records),
            file.fare_cents,
        )

    expected = [
        (file.file_name, *get_expected_outcome(file))
        for file in read_data_files(data_dir)
    ]
    assert_same_rows(queries.codec_rewrite(spark, data_dir), expected)


def test_incremental_ingest_over_three_runs(spark, data_dir):
    expected = []
    for file in read_data_files(data_dir):
        first_run = 1 if file.landed_at < datetime(2025, 7, 1) else 2
        for run_no in range(first_run, 4):
            status = "skipped" if file.records and run_no > first_run else file.status
            expected.append((run_no, file.file_name, status, len(file.records)))
    assert_same_rows(queries.incremental_ingest(spark, data_dir), expected)


def test_every_ingested_file_is_verified(spark, data_dir):
    expected = [
        (
            file.file_name,
            "verified",
            len(file.records),
            len(file.records),
            file.fare_cents,
            file.fare_cents,
        )
        for file in read_data_files(data_dir)
        if file.records
    ]
    assert_same_rows(queries.raw_layer_verification(spark, data_dir), expected)


def test_verification_detects_changed_lost_and_new_files(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    valid_bytes = to_parquet_bytes(THREE_RIDES)
    ingest(
        make_landing_listing(
            spark,
            tmp_path / "landing",
            same=valid_bytes,
            shifted=valid_bytes,
            lost=valid_bytes,
        ),
        raw,
    )
    shifted_table = published(
        ride(at=NOON.replace(hour=13), fare_amount=fare) for fare in (1.0, 2.0, 3.0)
    )
    listing = make_landing_listing(
        spark,
        tmp_path / "landing",
        shifted=to_parquet_bytes(shifted_table),
        lost=b"",
        new=valid_bytes,
    )

    result = verify_raw_layer(inspect_listing(listing), raw.records())
    assert dict(result.select("file_name", "verdict").collect()) == {
        "same.parquet": "verified",
        "shifted.parquet": "differs",
        "lost.parquet": "no_original",
        "new.parquet": "not_ingested",
    }


def test_recompress_preserves_data_and_leaves_source_files_unchanged(
    spark, odd_dir, tmp_path
):
    listing = write_missing_files(
        read_landing_files(spark, odd_dir), str(tmp_path / "the landing")
    )
    result = recompress(listing, str(tmp_path / "snappy"))
    rewritten_names = {
        row.file_name for row in result.where("action = 'rewritten'").collect()
    }

    assert {path.name for path in (tmp_path / "snappy").iterdir()} == rewritten_names
    for file in all_files(odd_dir):
        assert (
            tmp_path / "the landing" / file.file_name
        ).read_bytes() == file.file_data
        if file.file_name in rewritten_names:
            output_file = pq.ParquetFile(tmp_path / "snappy" / file.file_name)
            assert output_file.read().equals(file.table)
            chunks = [
                chunk
                for group in output_file.metadata.to_dict()["row_groups"]
                for chunk in group["columns"]
            ]
            assert {chunk["compression"] for chunk in chunks} == {"SNAPPY"}
    for rerun_listing, target in ((listing, "snappy"), (result, "elsewhere")):
        assert (
            recompress(rerun_listing, str(tmp_path / target))
            .where("action = 'rewritten'")
            .isEmpty()
        )


def test_split_inspection_matches_whole_file_inspection(spark, tmp_path):
    rides = published(
        ride(at=NOON.replace(minute=minute), fare_amount=float(minute))
        for minute in range(60)
    )
    data = to_parquet_bytes(rides, row_group_size=7)
    listing = make_landing_listing(
        spark, tmp_path, whole=data, copy=data, damaged=corrupt_page_header(data)
    )

    split_result = inspect_listing(
        listing, InspectionDepth.BYTES, part_bytes=len(data) // 4
    )
    assert_same_rows(
        split_result.drop("digest").collect(),
        inspect_listing(listing).drop("digest").collect(),
    )
    assert_same_rows(
        split_result.groupBy("digest", "fare_cents").count().drop("digest"),
        [(177_000, 2), (None, 1)],
    )
    assert (
        inspect_listing(listing, InspectionDepth.FOOTER).where("row_count = 60").count()
        == 3
    )


def test_large_file_is_split_across_tasks_to_avoid_skew(spark):
    sizes = [10 << 30] + [10 << 20] * 2048
    files = [
        {"file_name": f"{index}.parquet", "size_bytes": size}
        for index, size in enumerate(sizes)
    ]
    listing = make_df(spark, files, LISTING_SCHEMA)
    splits_df = Workload.of(listing).in_parts(listing)
    split_sizes_df = splits_df.selectExpr(
        "spark_partition_id() AS task", "size_bytes / parts AS own"
    )
    bytes_per_task = [
        task_bytes
        for _, task_bytes in split_sizes_df.groupBy("task").sum("own").collect()
    ]
    assert sum(bytes_per_task) == pytest.approx(sum(sizes))
    assert max(bytes_per_task) < sum(sizes) / 50


def test_ingest_loads_valid_files_then_reports_and_retries_failures(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    valid_bytes = to_parquet_bytes(THREE_RIDES)
    wrong_type_bytes = to_parquet_bytes(
        cast_column(THREE_RIDES, "passenger_count", pa.float64())
    )
    with pytest.raises(IncompleteIngestError) as exc_info:
        ingest(
            make_landing_listing(
                spark,
                tmp_path / "landing",
                a=valid_bytes,
                b=valid_bytes[:100],
                c=wrong_type_bytes,
            ),
            raw,
        )
    assert_same_rows(
        exc_info.value.failures.select("file_name"), [("b.parquet",), ("c.parquet",)]
    )
    assert_same_rows(raw.files(), [("a.parquet", 3)])

    report = ingest(
        make_landing_listing(spark, tmp_path / "landing", b=valid_bytes, c=valid_bytes),
        raw,
    )
    assert [row.status for row in report.orderBy("file_name").collect()] == [
        "skipped",
        "ingested",
        "ingested",
    ]
    assert raw.records().count() == 9


def test_failure_between_loads_keeps_only_committed_loads(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    listing = make_landing_listing(
        spark,
        tmp_path / "landing",
        **dict.fromkeys("abc", to_parquet_bytes(THREE_RIDES)),
    )
    with stop_at_move(1), pytest.raises(SimulatedJobFailure):
        load_files(listing, raw, files_per_load=2)
    assert raw.records().count() == 6

    ingest(listing, raw)
    assert_same_rows(
        raw.records().groupBy("file_name").count(),
        [(f"{name}.parquet", 3) for name in "abc"],
    )


def test_file_modified_after_listing_is_not_ingested(spark, tmp_path, caplog):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    listing = make_landing_listing(
        spark, tmp_path / "landing", a=to_parquet_bytes(THREE_RIDES)
    )
    make_landing_listing(
        spark, tmp_path / "landing", a=to_parquet_bytes(THREE_RIDES.slice(1))
    )
    with pytest.raises(IncompleteIngestError, match="a.parquet"):
        ingest(listing, raw)
    assert "changed" in caplog.text
    assert raw.files().isEmpty() and not raw.loads()


@pytest.mark.parametrize("parts", [1, 4])
def test_corrupt_page_in_later_row_group_rejects_entire_file(spark, tmp_path, parts):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    data = to_parquet_bytes(
        published(ride(fare_amount=float(record_no)) for record_no in range(60)),
        row_group_size=7,
    )
    listing = make_landing_listing(
        spark,
        tmp_path / "landing",
        sound=data,
        damaged=corrupt_page_header(data, row_group=5),
    )

    report = load_files(listing, raw, part_bytes=len(data) // parts + 1)

    expected_report = [
        ("sound.parquet", "ingested", 60),
        ("damaged.parquet", "failed", 0),
    ]
    assert_same_rows(report.select("file_name", "status", "row_count"), expected_report)
    assert_same_rows(raw.files(), [("sound.parquet", 60)])
    expected_records = [
        ("sound.parquet", record_no, float(record_no)) for record_no in range(60)
    ]
    assert_same_rows(
        raw.records().select("file_name", "record_no", "fare_amount"), expected_records
    )


@pytest.mark.parametrize("unit, as_int96", [("ms", False), ("ns", False), ("us", True)])
def test_timestamps_are_preserved_across_parquet_encodings(
    spark, tmp_path, unit, as_int96
):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    dst_gap_ts = datetime(2025, 3, 9, 2, 30)
    table = cast_column(
        published([ride(at=dst_gap_ts)]), "tpep_pickup_datetime", pa.timestamp(unit)
    )
    data = to_parquet_bytes(table, use_deprecated_int96_timestamps=as_int96)
    ingest(make_landing_listing(spark, tmp_path / "landing", a=data), raw)
    assert_same_rows(raw.records().select("pickup_ts"), [(dst_gap_ts,)])
    assert_same_rows(
        scan_folder(spark, str(tmp_path / "landing")).select("pickup_ts"),
        [(dst_gap_ts,)],
    )


def test_many_corrupt_files_are_all_reported_without_breaking_predicate_pushdown(
    spark, tmp_path, caplog, capsys
):
    corrupt_files = {f"bad {index}": b"an error page" for index in range(1_100)}
    listing = make_landing_listing(
        spark, tmp_path / "landing", good=to_parquet_bytes(THREE_RIDES), **corrupt_files
    )

    filtered_df = (
        scan_folder(spark, str(tmp_path / "landing"))
        .where("fare_amount > 1")
        .select("fare_amount")
    )
    filtered_df.explain()
    assert (
        "GreaterThan(fare_amount,1.0)" in capsys.readouterr().out
        and filtered_df.count() == 2
    )
    assert caplog.text.count("cannot use bad") == len(corrupt_files)

    with pytest.raises(
        IncompleteIngestError,
        match="1100 files not ingested, all listed in .* and 1050 more",
    ) as exc_info:
        ingest(listing, RawLayer(spark, str(tmp_path / "raw")))
    failures_df = spark.read.parquet(exc_info.value.location)
    assert_same_rows(
        failures_df.select("file_name"),
        [(f"{name}.parquet",) for name in corrupt_files],
    )


@pytest.mark.parametrize("recompressed", [False, True])
def test_transient_read_failure_is_retried_and_not_treated_as_corruption(
    spark, tmp_path, recompressed
):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    listing = make_landing_listing(
        spark, tmp_path / "landing", a=to_parquet_bytes(THREE_RIDES)
    )
    with one_failed_read(tmp_path / "failed"):
        ingest(
            (
                recompress(listing, str(tmp_path / "snappy")).where("error IS NULL")
                if recompressed
                else listing
            ),
            raw,
        )
    assert_same_rows(raw.records().select("record_no"), [(0,), (1,), (2,)])


def test_load_uses_native_parquet_scan_and_skips_write_without_new_data(
    spark, tmp_path, capsys
):
    class ExplainingLayer(RawLayer):
        def add_load(self, records, files):
            records.explain()
            return super().add_load(records, files)

    raw = ExplainingLayer(spark, str(tmp_path / "raw"))
    empty_parquet = to_parquet_bytes(THREE_RIDES.slice(3))
    listing = make_landing_listing(
        spark,
        tmp_path / "landing",
        a=to_parquet_bytes(THREE_RIDES),
        bad=b"",
        empty=empty_parquet,
    )
    for _ in range(2):
        load_files(listing, raw)
    plans = capsys.readouterr().out
    assert (
        plans.count("Physical Plan") == plans.count("FileScan parquet") == 1
        and "Arrow" not in plans
    )


def test_raw_layer_assigns_row_ids_by_file_name_and_position(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    for name in ("undated", "green_tripdata_2025-02"):
        ingest(
            make_landing_listing(
                spark, tmp_path / "landing", **{name: to_parquet_bytes(THREE_RIDES)}
            ),
            raw,
        )
    months = [date(2025, 2, 1)] * 3 + [None] * 3
    rides = raw.as_rides().select("row_id", "file_month", "fare_amount")
    assert_same_rows(rides, zip(range(6), months, [1.0, 2.0, 3.0] * 2))


def test_special_characters_in_paths_are_treated_literally(spark, tmp_path):
    names = ["a", "[a]", "*", "{a,b}", "a\\b", "12:30", "12:30 [1]", "50%25 +é"]
    make_landing_listing(
        spark,
        tmp_path / "landing [2025]",
        **dict.fromkeys(names, to_parquet_bytes(THREE_RIDES)),
    )
    counts = (
        scan_folder(spark, str(tmp_path / "landing [2025]"))
        .groupBy("file_name")
        .count()
    )
    assert_same_rows(counts, [(f"{name}.parquet", 3) for name in names])


def test_path_traversal_in_file_name_is_rejected(spark, tmp_path):
    files = make_df(
        spark,
        [{"file_name": "../escaped", "landed_at": NOON, "file_data": b"x"}],
        LANDING_FILES_SCHEMA,
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_missing_files(files, str(tmp_path / "landing"))
    assert not (tmp_path / "escaped").exists()
