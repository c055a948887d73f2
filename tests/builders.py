"""Builders for small test tables and files. All rides, updates and corrupt files are synthetic."""

import io
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from meterlake import schema

NOON = datetime(2025, 3, 4, 12)

TABLE_SCHEMAS = {
    "rides": schema.RAW_RIDES_SCHEMA,
    "reissued_rides": schema.RAW_RIDES_SCHEMA,
    "ride_updates": schema.RIDE_UPDATES_SCHEMA,
    "landing_files": schema.LANDING_FILES_SCHEMA,
    "zones": schema.ZONES_SCHEMA,
    "lineitem": schema.build_schema(
        l_orderkey=LongType(),
        l_linenumber=IntegerType(),
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], DoubleType()
        ),
    ),
}


def ride(
    row_id: int = 0, at: datetime = NOON, seconds: float = 600, **overrides
) -> dict:
    """Build a valid raw ride row with pickup time `at`, then apply `overrides`."""
    return {
        "row_id": row_id,
        "file_month": date(2025, at.month, 1),
        **dict.fromkeys(schema.CHARGE_COLUMNS, 0.0),
        "vendor_id": 1,
        "pickup_ts": at,
        "dropoff_ts": at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "pu_location_id": 1,
        "do_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        **overrides,
    }


def update(
    update_id: int, change_type: str | None, base_ride: dict, day: int = 1, **overrides
) -> dict:
    """Build an update row for `base_ride`, issued on `day` of January 2026."""
    metadata = {
        "update_id": update_id,
        "issued_at": datetime(2026, 1, day),
        "change_type": change_type,
        "remark": None,
    }
    return base_ride | metadata | overrides


def make_zone_row(
    location_id: int, borough: str | None, name: str | None = None
) -> dict:
    return {"location_id": location_id, "borough": borough, "zone_name": name}


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    table_schema: StructType = schema.RAW_RIDES_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema)), table_schema
    )


def write_rows(path: Path, rows: Iterable[dict], table_schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema)), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(folder)


def published(rides: Iterable[dict]) -> pa.Table:
    """Build an Arrow table of rides using the source column names."""
    table = pa.Table.from_pylist(list(rides), to_arrow_schema(schema.RIDE_SCHEMA))
    return table.rename_columns(
        [schema.SOURCE_COLUMN_NAMES[name] for name in table.column_names]
    )


def to_parquet_bytes(
    table: pa.Table, compression: str | dict = "zstd", **options
) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink, compression=compression, **options)
    return sink.getvalue()


def corrupt_page_header(data: bytes, row_group: int = 0) -> bytes:
    """Return a copy of the file with the first page header of `row_group` overwritten and the footer intact."""
    offset = (
        pq.read_metadata(io.BytesIO(data))
        .row_group(row_group)
        .column(0)
        .dictionary_page_offset
    )
    return data[:offset] + b"\xff" * 24 + data[offset + 24 :]


def cast_column(table: pa.Table, name: str, data_type: pa.DataType) -> pa.Table:
    return table.set_column(
        table.column_names.index(name), name, table[name].cast(data_type)
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with many nulls, ties, duplicates and boundary values."""
    rng = random.Random(7)
    rides = _make_edge_case_rides(rng)
    return {
        "rides": rides,
        "reissued_rides": _make_edge_case_reissued_rides(rng, rides),
        "ride_updates": _make_edge_case_updates(rng, rides),
        "landing_files": _make_edge_case_files(rides),
        "zones": [
            {"location_id": 1, "borough": "North", "zone_name": "Harbour"},
            {"location_id": 2, "borough": "NORTH", "zone_name": " Harbour "},
            {"location_id": 3, "borough": None, "zone_name": "Côte"},
            {"location_id": 4, "borough": "Unknown", "zone_name": None},
            {"location_id": 50, "borough": None, "zone_name": "Never used"},
        ],
        "lineitem": [
            {"l_orderkey": 1, "l_linenumber": None, "l_quantity": 1.0, "l_tax": 0.25},
            {"l_orderkey": 1, "l_linenumber": None, "l_quantity": 4.0},
            {"l_orderkey": 2, "l_linenumber": 1, "l_quantity": None},
        ],
    }


# Timestamps near midnight, year boundaries, both DST transitions, a leap day and the Unix epoch.
_BOUNDARY_TIMESTAMPS = [
    datetime(2024, 12, 31, 23, 50),
    datetime(2025, 1, 29, 5, 59),
    datetime(2025, 2, 5, 11, 59),
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59),
    datetime(2025, 6, 14, 17, 59),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 12, 31, 23, 58),
    datetime(2036, 2, 29, 0, 0),
    datetime(1969, 12, 31, 23, 58),
]
_COLUMN_VALUE_CHOICES = {
    "file_month": [date(2025, month, 1) for month in (1, 3, 3, 4, 11, 12)],
    "vendor_id": [1, 1, 1, 2, None],
    "passenger_count": [1, 1, 1, 2, 5, None, None, None, 0],
    "trip_distance": [
        0.99,
        1.0,
        2.0,
        2.0,
        2.0,
        3.0,
        6.0,
        10.0,
        4321.5,
        7.3,
        0.0,
        -1.0,
        None,
    ],
    "rate_code_id": [1, 1, 99, None],
    "store_and_fwd_flag": ["N", "N", "n", " N", "", None],
    "pu_location_id": [1, 1, 1, 2, 3, 4, -7, None],
    "do_location_id": [2, 2, 2, 1, 3, 2**40, None],
    "payment_type": [1, 1, 2, 0, None],
    "fare_amount": [
        10.0,
        10.0,
        10.0,
        10.0,
        10.01,
        11.3,
        70.07,
        900.0,
        0.0,
        -10.0,
        None,
    ],
    "extra": [0.0, -0.0, 1.1, -2.2, None],
    "tip_amount": [0.0, 2.0, 1.99, 14.35, None],
    "total_amount": [10.0, 12.0, 13.1, 84.42, -10.0, None],
    "airport_fee": [None],
}


def _make_random_ride(rng: random.Random) -> dict:
    at = rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
        seconds=rng.choice([0, 0.4, 59.9, 60, 60.4, 120, 1860, 3660, 21720])
    )
    row = ride(
        at=at,
        seconds=rng.choice([600, 600, 600, 660, 660.5, 1234, 0.3, 0, -5, 200_000]),
    )
    row |= {name: rng.choice(values) for name, values in _COLUMN_VALUE_CHOICES.items()}
    return row | {
        name: None for name in ("pickup_ts", "dropoff_ts") if rng.random() < 0.02
    }


def _make_edge_case_rides(rng: random.Random) -> list[dict]:
    rides = [_make_random_ride(rng) for _ in range(1000)]
    rides += rng.sample(rides, 100)
    rides.append(ride() | dict.fromkeys(schema.RIDE_COLUMNS))
    # Simulate data skew: one ride key, which contains a null, accounts for a third of all rows.
    hot_key = {name: ride(vendor_id=None)[name] for name in schema.RIDE_KEY}
    rides += [_make_random_ride(rng) | hot_key for _ in range(550)]
    return _assign_row_ids(rng, rides)


def _assign_row_ids(rng: random.Random, rides: list[dict]) -> list[dict]:
    """Assign unique random row IDs, independent of source file and row order."""
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rides, rng.sample(range(-100, 2**62), len(rides)))
    ]


def _make_edge_case_reissued_rides(rng: random.Random, rides: list[dict]) -> list[dict]:
    march_rides = [
        row for row in rides if row["file_month"].month == 3 and rng.random() < 0.8
    ]
    revised_rides = [
        (
            row | {"tip_amount": None, "store_and_fwd_flag": "Y"}
            if rng.random() < 0.3
            else row
        )
        for row in march_rides
    ]
    new_rides = [
        _make_random_ride(rng) | {"file_month": date(2025, month, 1)}
        for month in (3, 7)
        for _ in range(15)
    ]
    return _assign_row_ids(
        rng, [*revised_rides, *new_rides, ride(at=datetime(2025, 7, 7))]
    )


def _make_edge_case_updates(rng: random.Random, rides: list[dict]) -> list[dict]:
    change_types = [
        "upsert",
        "upsert",
        " UPSERT ",
        "delete",
        "Delete",
        "\tupsert",
        "hold",
        "",
        None,
    ]
    targets = [
        *rng.sample(rides, 60),
        *(_make_random_ride(rng) for _ in range(20)),
        ride(at=datetime(2025, 9, 9)),
    ]
    updates = []
    for update_id in range(300):
        target = rng.choice(targets)
        revised_ride = _make_random_ride(rng) | {
            name: target[name] for name in schema.RIDE_KEY
        }
        remark = rng.choice([None, "", 'said "déjà vu"\n' * 1500])
        updates.append(
            update(
                update_id,
                rng.choice(change_types),
                revised_ride,
                day=rng.randint(1, 3),
                remark=remark,
            )
        )
    return updates + rng.sample(updates, 30)


def _make_edge_case_files(rides: list[dict]) -> list[dict]:
    tables = [published(rides[start : start + 80]) for start in range(0, 1200, 60)]
    valid_bytes = to_parquet_bytes(tables[0])
    mixed_codecs = dict.fromkeys(tables[1].column_names, "snappy") | {
        "tip_amount": "gzip",
        "extra": "none",
    }
    uppercase_table = tables[4].rename_columns(
        [*map(str.upper, tables[4].column_names)]
    )
    contents = {
        "rides_2025-01_1.parquet": valid_bytes,
        "rides_2025-01_1 (1).parquet": valid_bytes,
        "Rides_2025-01_1.parquet": valid_bytes,
        "rides_2025-02_mixed.parquet": to_parquet_bytes(
            tables[1], mixed_codecs, row_group_size=7
        ),
        "rides_2025-03_snappy.parquet": to_parquet_bytes(tables[2], "snappy"),
        "rides_2025-03_narrow.parquet": to_parquet_bytes(
            cast_column(tables[3], "VendorID", pa.int32())
        ),
        "rides_2025-03_upper.parquet": to_parquet_bytes(uppercase_table),
        "rides_2025-04_fewer.parquet": to_parquet_bytes(
            tables[5].drop_columns(["fare_amount", "tpep_pickup_datetime"])
        ),
        "rides_2025-04_more.parquet": to_parquet_bytes(
            tables[6].add_column(3, "booked", pa.array([True] * 80))
        ),
        "rides_2025-05_empty.parquet": to_parquet_bytes(published([])),
        "rides_2025-06_50% a+b [1]{x,y}*#?:ü's.parquet": to_parquet_bytes(tables[19]),
        "rides_2025-13_no_month.parquet": to_parquet_bytes(tables[7]),
        "rides_2025-07_zero_bytes.parquet": b"",
        "rides_2025-07_cut_off.parquet": valid_bytes[:900],
        "rides_2025-04_error_page.parquet": b"<html>not found</html>",
        "rides_2025-08_damaged.parquet": corrupt_page_header(
            to_parquet_bytes(tables[8])
        ),
        "rides_2025-08_damaged_snappy.parquet": corrupt_page_header(
            to_parquet_bytes(tables[9], "snappy")
        ),
        "rides_2025-09_1.parquet.tmp": valid_bytes,
        "rides_2025-09_2.PARQUET": valid_bytes,
        "fetch.log.gz": b"done",
    }
    return [
        {
            "file_name": name,
            "landed_at": datetime(2025, 6 + index % 2, 1),
            "file_data": data,
        }
        for index, (name, data) in enumerate(contents.items())
    ]
