"""External tables: catalog entries that reference a layer's files without copying or owning them."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.sources.layer import Layer
from meterlake.sources.paths import StoragePath

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


class ExternalTable:
    """A catalog table backed by `layer`. Once registered, it stays in sync with changes made through `layer`."""

    def __init__(self, name: str, layer: Layer):
        self.name = _validate_table_name(name)
        self.layer = layer
        self._spark = layer.spark
        layer.when_changed(self._repair_if_registered)

    def register(self) -> None:
        """Create the table if it does not exist and sync its partitions. Idempotent."""
        location = str(self.layer.root).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.layer.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.layer.partition_columns)}) LOCATION '{location}'"
        )
        registered_location = self._location()
        if registered_location != str(self.layer.root):
            raise ValueError(
                f"table {self.name} already exists over {registered_location}, not {self.layer.root}"
            )
        self.sync_partitions()

    def register_view(self, name: str, column_aliases: Mapping[str, str]) -> None:
        """Create the view `name` if it does not exist, selecting and renaming columns according to `column_aliases`."""
        projection = ", ".join(
            f"{column} AS {alias}" for column, alias in column_aliases.items()
        )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {_validate_table_name(name)} AS SELECT {projection} FROM {self.name}"
        )

    def sync_partitions(self) -> None:
        """Add new partitions to the catalog and drop those whose directory no longer exists."""
        if not self.layer.finish_pending_change():
            self._repair_if_registered()

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def read(self) -> DataFrame:
        """Read the catalog table. During a pending commit, read the layer instead, as only it can locate all rows."""
        return (
            self.layer.read()
            if self.layer.has_pending_change()
            else self._spark.table(self.name)
        )

    def listed_partitions(self) -> DataFrame:
        """Return `partition_spec` and the partition columns for each partition in the catalog."""
        schema = self.layer.schema
        return self._spark.sql(f"SHOW PARTITIONS {self.name}").select(
            F.col("partition").alias("partition_spec"),
            *(
                F.regexp_extract("partition", f"(?:^|/){name}=([^/]*)", 1)
                .try_cast(schema[name].dataType)
                .alias(name)
                for name in self.layer.partition_columns
            ),
        )

    def partition_inventory(self) -> DataFrame:
        """Return each catalog partition with its row count in the table as `total_rides`."""
        counts = (
            self.read()
            .groupBy(*self.layer.partition_columns)
            .count()
            .select(self.layer.partition_name().alias("partition_spec"), "count")
        )
        return (
            self.listed_partitions()
            .join(counts, "partition_spec", "left")
            .select(
                "partition_spec",
                *self.layer.partition_columns,
                coalesce_zero("count").alias("total_rides"),
            )
        )

    def _repair_if_registered(self) -> None:
        if self._spark.catalog.tableExists(self.name):
            self._spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _location(self) -> str:
        details = self._spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        return str(StoragePath(self._spark, location))
