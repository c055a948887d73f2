"""Brute-force reference reader for the `landing_files` table. Loads each file in full to verify job output."""

import io
import re
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.schema import SOURCE_COLUMN_NAMES
from tests.builders import write_tables


@dataclass
class LandedFile:
    file_name: str
    landed_at: datetime
    file_data: bytes

    def __post_init__(self):
        self.is_data_file = self.file_name.endswith(".parquet")
        month_match = re.match(r"rides_(\d{4})-(0[1-9]|1[0-2])", self.file_name)
        self.file_month = (
            date(*map(int, month_match.groups()), 1) if month_match else None
        )
        try:
            self.table = pq.read_table(io.BytesIO(self.file_data))
        except (pa.ArrowException, OSError):
            self.table = None
        self.readable = self.table is not None
        source_rows = self.table.to_pylist() if self.readable else []
        normalized_rows = [
            {name.lower(): value for name, value in record.items()}
            for record in source_rows
        ]
        self.records = [
            {
                name: row.get(source_name.lower())
                for name, source_name in SOURCE_COLUMN_NAMES.items()
            }
            for row in normalized_rows
        ]
        self.fare_cents = sum(
            round(record["fare_amount"] * 100)
            for record in self.records
            if record["fare_amount"]
        )
        self.status = (
            "ingested" if self.records else "empty" if self.readable else "failed"
        )

    def codecs(self) -> list[list[str]]:
        """Return the compression codec of each column chunk in each non-empty row group."""
        row_groups = pq.read_metadata(io.BytesIO(self.file_data)).to_dict()[
            "row_groups"
        ]
        return [
            [chunk["compression"].lower() for chunk in group["columns"]]
            for group in row_groups
            if group["num_rows"]
        ]


def all_files(data_dir: str) -> list[LandedFile]:
    return [
        LandedFile(**row)
        for row in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    ]


def read_data_files(data_dir: str) -> list[LandedFile]:
    return sorted(
        (file for file in all_files(data_dir) if file.is_data_file),
        key=lambda file: file.file_name.encode(),
    )


def write_landed_rides_table(data_dir: str, output_dir: Path) -> str:
    """Write a data directory whose `rides` table holds the landed records, numbered by file name and row position."""
    records = (
        record | {"file_month": file.file_month}
        for file in read_data_files(data_dir)
        for record in file.records
    )
    return write_tables(
        output_dir,
        rides=[record | {"row_id": index} for index, record in enumerate(records)],
    )
