"""Approximate profiles from fixed-size sketches, which shuffle kilobytes per task instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from meterlake.functions.bands import day_part
from meterlake.functions.columns import all_of, fingerprint
from meterlake.profiling.exact import aggregate_per_column
from meterlake.profiling.incremental import filter_unprofiled_months
from meterlake.reports.routes import filter_known_routes
from meterlake.schema import MEASURE_COLUMNS, RIDE_KEY, ROUTE_KEY, build_schema
from meterlake.sources.layer import Layer

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14
# A KLL sketch of this size has a normalized rank error below 0.05%, with 99% confidence.
_KLL_SIZE = 8192
_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

_MONTH_SKETCH_SCHEMA = build_schema(
    row_count=LongType(), rides=BinaryType(), routes=BinaryType(), file_month=DateType()
)


def approximate_profile(raw: DataFrame) -> DataFrame:
    """Estimate the distinct count and 1st, 50th and 99th percentiles of each numeric ride column in one pass."""

    def build_sketch_exprs(name: str) -> dict[str, str]:
        hll_sketch = f"hll_sketch_agg(xxhash64({name}), {_HLL_LOG_BUCKETS}) FILTER (WHERE {name} IS NOT NULL)"
        return {
            "value_count": f"count({name})",
            "approx_distinct": f"hll_sketch_estimate({hll_sketch})",
            "ranks": f"kll_sketch_agg_double(double({name}), {_KLL_SIZE})",
        }

    percentiles = {
        name: F.when(
            F.col("value_count") > 0,
            F.kll_sketch_get_quantile_double("ranks", F.lit(fraction)),
        )
        for name, fraction in _PERCENTILES.items()
    }
    return (
        aggregate_per_column(
            raw, {name: build_sketch_exprs(name) for name in MEASURE_COLUMNS}
        )
        .withColumns(percentiles)
        .drop("ranks")
    )


class DistinctCountSketches:
    """HyperLogLog sketches of the distinct rides and routes in each monthly file, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = Layer(spark, path, _MONTH_SKETCH_SCHEMA, ["file_month"])

    def take_in(self, raw: DataFrame) -> None:
        """Compute and append sketches for the unprofiled monthly files in `raw`, in one pass."""
        route_hash = F.when(all_of(map(F.isnotnull, ROUTE_KEY)), F.xxhash64(*ROUTE_KEY))
        self.summaries.append(
            filter_unprofiled_months(self.summaries, raw)
            .groupBy("file_month")
            .agg(
                F.count("*").alias("row_count"),
                F.hll_sketch_agg(fingerprint(*RIDE_KEY), _HLL_LOG_BUCKETS).alias(
                    "rides"
                ),
                F.hll_sketch_agg(route_hash, _HLL_LOG_BUCKETS).alias("routes"),
            )
        )

    def by_period(self) -> DataFrame:
        """Estimate distinct counts per month, quarter and year by merging the stored sketches."""
        year = F.format_string("%04d", F.year("file_month"))
        periods = F.array(
            F.format_string("%s-%02d", year, F.month("file_month")),
            F.format_string("%s-Q%d", year, F.quarter("file_month")),
            year,
        )
        return (
            self.summaries.read()
            .withColumn("period", F.explode(periods))
            .groupBy("period")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.hll_sketch_estimate(F.hll_union_agg("rides")).alias("approx_rides"),
                F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
            )
        )


def frequent_routes(rides: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the (route, day part) heavy hitters that account for at least 1 / `one_in` of the rows.

    The first pass keeps `2 * one_in` counters per task (Misra-Gries), which guarantees no false negatives.
    The second pass counts only those candidates, with all other rows as one group, so the counts are exact.
    """
    group_cols = [*ROUTE_KEY, "day_part"]
    routes = filter_known_routes(rides).select(*ROUTE_KEY, day_part().alias("day_part"))
    hashed_routes = routes.withColumn("tag", F.xxhash64(*group_cols))
    candidates = hashed_routes.freqItems(["tag"], support=1 / (2 * one_in)).select(
        F.explode("tag_freqItems").alias("tag"), F.lit(True).alias("is_candidate")
    )
    return (
        hashed_routes.join(F.broadcast(candidates), "tag", "left")
        .groupBy(
            *(
                F.when(F.col("is_candidate"), F.col(name)).alias(name)
                for name in group_cols
            )
        )
        .agg(F.count("*").alias("approx_rows"))
        .agg(
            F.collect_list(F.struct("*")).alias("counted"),
            F.sum("approx_rows").alias("total_rows"),
        )
        .select(F.inline("counted"), "total_rows")
        .where(
            F.isnotnull("pu_location_id")
            & (F.col("approx_rows") * one_in >= F.col("total_rows"))
        )
    )
