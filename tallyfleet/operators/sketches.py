"""Fleet-wide estimates from mergeable sketches. Each estimate scans its input once and shuffles only sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import HOUR, bucket_start, utc_date
from tallyfleet.functions.json_text import with_column_evaluated_once
from tallyfleet.functions.maps import sorted_entries
from tallyfleet.functions.text import all_non_empty, present
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators.counters import filter_accepted

# 2**15 HyperLogLog registers give a standard error of 0.6 percent, and count a few thousand series exactly.
_REGISTER_BITS = 15

# Limits the rank error to 0.1 percent.
_RANK_ACCURACY = 1000

# Minimum share of an hour's datagrams for a key to be reported. Tracking this many keys keeps the count error
# under 0.05 percent of the total, so every key with at least 1 percent is reported and none below 0.8 percent.
HEAVY_HITTER_SHARE = 0.009
_MAX_TRACKED_KEYS = 10_000


def estimate_series_cardinality(points: DataFrame) -> DataFrame:
    """Estimate the distinct series count per measurement for each day and its trailing seven-day window."""
    series_keys = [*HOST_KEY, "instance"]
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    series_hash = F.xxhash64(
        *series_keys, *map(F.isnull, series_keys), sorted_entries("tags")
    )
    is_same_day = F.col("days_later") == 0
    return (
        with_column_evaluated_once(points, "series", series_hash)
        .groupBy("measurement", utc_date("ingest_time").alias("day"))
        .agg(
            F.count("*").alias("point_count"),
            F.hll_sketch_agg("series", _REGISTER_BITS).alias("sketch"),
        )
        .withColumn("days_later", F.explode(F.lit(list(range(7)))))
        .groupBy("measurement", F.date_add("day", "days_later").alias("ingest_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("point_count"))).alias("point_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_series"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_series"),
        )
        .filter(present("point_count"))
        .withColumn("week_series", F.greatest("day_series", "week_series"))
    )


def estimate_daily_percentiles(points: DataFrame) -> DataFrame:
    """Estimate the daily fleet-wide p50, p95 and p99 of every field and counter, and compute the exact maximum."""
    return (
        points.filter(
            (F.col("measurement") != "node")
            & all_non_empty("instance")
            & present("point_value")
        )
        .groupBy(
            "measurement", "instance", utc_date("ingest_time").alias("ingest_date")
        )
        .agg(
            F.count("*").alias("point_count"),
            F.percentile_approx("point_value", [0.5, 0.95, 0.99], _RANK_ACCURACY).alias(
                "p"
            ),
            F.max("point_value").alias("max_value"),
        )
        .selectExpr(
            "measurement",
            "instance",
            "ingest_date",
            "point_count",
            "p[0] AS p50",
            "p[1] AS p95",
            "p[2] AS p99",
            "max_value",
        )
    )


def find_heavy_hitters(parsed_datagrams: DataFrame) -> DataFrame:
    """Find the counter keys that account for about one percent or more of an hour's valid datagrams."""
    top_keys = F.expr(
        f"approx_top_k(counter_key, {int(2 / HEAVY_HITTER_SHARE)}, {_MAX_TRACKED_KEYS})"
    )
    return (
        filter_accepted(parsed_datagrams)
        .groupBy(bucket_start("received_at", HOUR).alias("hour_start"))
        .agg(top_keys.alias("leaders"), F.count("*").alias("hour_total"))
        .select(
            "hour_start",
            F.inline("leaders").alias("counter_key", "estimated_count"),
            "hour_total",
        )
        .filter(F.col("estimated_count") >= HEAVY_HITTER_SHARE * F.col("hour_total"))
    )
