"""Explicit schemas and column groups. Ride data is never read with an inferred schema."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    fields = [field for part in parts for field in part]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Default year for yearly reports.
DEFAULT_YEAR = 2025

RIDE_SCHEMA = build_schema(
    vendor_id=LongType(),
    pickup_ts=TimestampNTZType(),
    dropoff_ts=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    rate_code_id=LongType(),
    store_and_fwd_flag=StringType(),
    pu_location_id=LongType(),
    do_location_id=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
    cbd_congestion_fee=DoubleType(),
)
RIDE_COLUMNS = tuple(RIDE_SCHEMA.fieldNames())

# Rides have no ID. These columns form the natural key and are compared with null-safe equality.
RIDE_KEY = ("vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id")
RIDE_NON_KEY_COLUMNS = tuple(name for name in RIDE_COLUMNS if name not in RIDE_KEY)
ROUTE_KEY = ("pu_location_id", "do_location_id")

# Charges that are expected to sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
MEASURE_COLUMNS = ("passenger_count", "trip_distance", *CHARGE_COLUMNS, "total_amount")

# Valid codes as defined by the publisher. payment_type is pre-booked (0), card (1), cash (2), no charge (3)
# or disputed (4); store_and_fwd_flag indicates whether the meter buffered the record before sending it.
KNOWN_CODES = {
    "payment_type": ("0", "1", "2", "3", "4"),
    "store_and_fwd_flag": ("N", "Y"),
}

# Maps each ride column to its name in the publisher's source files.
SOURCE_COLUMN_NAMES = {name: name for name in RIDE_COLUMNS} | {
    "vendor_id": "VendorID",
    "pickup_ts": "tpep_pickup_datetime",
    "dropoff_ts": "tpep_dropoff_datetime",
    "rate_code_id": "RatecodeID",
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
    "airport_fee": "Airport_fee",
}

# Column aliases for the compatibility view, which supports SQL written against the source files.
VIEW_COLUMN_NAMES = SOURCE_COLUMN_NAMES | {
    "trip_minutes": "trip_duration_minutes",
    "day_part": "pickup_time_of_day",
    "pickup_year": "pickup_year",
    "pickup_month": "pickup_month",
}

# A raw row is identified by its position in load order or its position in a landed file.
LOAD_POSITION_SCHEMA = build_schema(row_id=LongType(), file_month=DateType())
FILE_POSITION_SCHEMA = build_schema(file_name=StringType(), record_no=LongType())

RAW_RIDES_SCHEMA = build_schema(LOAD_POSITION_SCHEMA, RIDE_SCHEMA)
LANDED_RECORDS_SCHEMA = build_schema(FILE_POSITION_SCHEMA, RIDE_SCHEMA)
RIDE_UPDATES_SCHEMA = build_schema(
    build_schema(
        update_id=LongType(), issued_at=TimestampNTZType(), change_type=StringType()
    ),
    RIDE_SCHEMA,
    remark=StringType(),
)
LANDING_FILES_SCHEMA = build_schema(
    file_name=StringType(), landed_at=TimestampNTZType(), file_data=BinaryType()
)
ZONES_SCHEMA = build_schema(
    location_id=LongType(),
    borough=StringType(),
    zone_name=StringType(),
    service_zone=StringType(),
)

PICKUP_MONTH_COLUMNS = ("pickup_year", "pickup_month")
PICKUP_CALENDAR_SCHEMA = build_schema(
    pickup_date=DateType(), pickup_year=IntegerType(), pickup_month=IntegerType()
)

# Lineage of a processed ride: the raw row or correction it came from. Columns that do not apply are null.
LINEAGE_SCHEMA = build_schema(
    LOAD_POSITION_SCHEMA,
    FILE_POSITION_SCHEMA,
    origin=StringType(),
    update_id=LongType(),
)
PROCESSED_RIDES_SCHEMA = build_schema(
    RIDE_SCHEMA,
    build_schema(trip_minutes=DoubleType(), day_part=StringType()),
    LINEAGE_SCHEMA,
    PICKUP_CALENDAR_SCHEMA,
)
