"""Host capacity metrics: CPU, disk and network link utilisation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    DatetimeLike,
    bucket_start,
    timestamp_literal,
    micros_between,
)
from tallyfleet.functions.text import all_non_empty, present
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators.joins import salted_join
from tallyfleet.operators.keyed import latest
from tallyfleet.operators.ordered import SlicedWindow, slice_by_time
from tallyfleet.operators.points import (
    filter_cpu_idle,
    last_written,
    filter_by_measurement,
    tag,
    filter_up_to,
)

FILE_SYSTEM_KEY = (*HOST_KEY, "mount_point", "device_name")
LINK_KEY = (*HOST_KEY, "interface")

# The rate is null when consecutive samples are further apart than this.
MAX_RATE_GAP_SECONDS = 300


def busiest_nodes(points: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` nodes by mean CPU load for each hour.

    Loads are summed in hundredths and ranked as decimals, so that equal means tie exactly. Spark keeps only
    each hour's top rows in every task before the shuffle.
    """
    load_hundredths = F.round((100 - F.col("point_value")) * 100).cast("bigint")
    exact_mean = F.expr(
        "cast(hundredths AS DECIMAL(17, 0)) / cast(point_count AS DECIMAL(20, 0))"
    )
    rank_window = Window.partitionBy("hour_start").orderBy(exact_mean.desc(), "node_ip")
    return (
        filter_cpu_idle(points)
        .filter(F.col("point_value").between(0, 100))
        .groupBy(bucket_start("ingest_time", HOUR).alias("hour_start"), "node_ip")
        .agg(
            F.sum(load_hundredths).alias("hundredths"),
            F.count("*").alias("point_count"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .selectExpr(
            "hour_start",
            "place",
            "node_ip",
            "hundredths / (point_count * 100) AS mean_busy",
            "point_count",
        )
    )


def disk_usage(points: DataFrame) -> DataFrame:
    """Return each file system's space and inode usage from its latest sample with `used` and a positive `size`."""
    valid_samples = _disk_samples(
        points, "size", "used", "inodes_size", "inodes_used"
    ).filter("used IS NOT NULL AND size > 0")
    return latest(valid_samples, FILE_SYSTEM_KEY, ["sample_time"]).selectExpr(
        *FILE_SYSTEM_KEY,
        "sample_time",
        "size AS size_kib",
        "used / size AS used_share",
        "if(inodes_size > 0, inodes_used / inodes_size, NULL) AS inode_share",
    )


def disk_forecast(points: DataFrame, now: DatetimeLike) -> DataFrame:
    """Forecast the days until each file system is full, using a linear regression on its used space.

    Requires at least three samples spanning a day or more. Growth below 1 KiB per day gives no forecast.
    """
    samples = _disk_samples(filter_up_to(points, now, "sample_time"), "size", "used")
    measured_at = F.when(present("used"), F.col("sample_time"))
    disk_stats = samples.groupBy(*FILE_SYSTEM_KEY).agg(
        F.min("used").alias("least_used"),
        F.max(F.when(present("size"), F.col("sample_time"))).alias("sized_at"),
        micros_between(F.min(measured_at), F.max(measured_at)).alias("span"),
    )
    # Subtract the minimum usage before fitting: at terabyte scale, a few KiB of growth would be lost to rounding.
    used_delta = F.col("used") - F.col("least_used")
    days = micros_between(timestamp_literal(now), measured_at) / (
        DAY * MICROS_PER_SECOND
    )
    slope = F.regr_slope(used_delta, days)
    days_remaining = F.expr("(latest_size - fitted_used) / growth_per_day")
    return (
        salted_join(
            samples,
            disk_stats.filter(F.col("span") >= DAY * MICROS_PER_SECOND),
            FILE_SYSTEM_KEY,
            by=["sample_time"],
        )
        .groupBy(*FILE_SYSTEM_KEY, "least_used")
        .agg(
            F.expr("max(if(sample_time = sized_at, size, NULL))").alias("latest_size"),
            F.count("used").alias("sample_count"),
            slope.alias("growth_per_day"),
            (F.col("least_used") + F.avg(used_delta) - slope * F.avg(days)).alias(
                "fitted_used"
            ),
        )
        .filter("sample_count >= 3")
        .withColumn(
            "days_to_full",
            F.when(
                F.col("growth_per_day") >= 1,
                F.when(days_remaining < 0, 0.0).otherwise(days_remaining),
            ),
        )
        .drop("least_used", "latest_size")
    )


def _disk_samples(points: DataFrame, *fields: str) -> DataFrame:
    """Pivot to one row per file system and sample time, with the last written value of each field."""
    return (
        filter_by_measurement(points, "filesystem")
        .select("*", tag("mount_point"), tag("device_name"))
        .filter(
            F.col("instance").isin(*fields)
            & all_non_empty(*FILE_SYSTEM_KEY)
            & present("sample_time", "point_value")
        )
        .groupBy(*FILE_SYSTEM_KEY, "sample_time")
        .agg(
            *[last_written(F.col("instance") == field).alias(field) for field in fields]
        )
    )


def link_utilisation(points: DataFrame) -> DataFrame:
    """Return the bit rate of each tx and rx sample, and its utilisation of the link speed as of that sample."""
    measurement = F.col("measurement")
    instance = F.col("instance")
    sample_time = F.col("sample_time")
    is_traffic = (measurement == "net") & instance.isin("tx", "rx")
    is_speed = (measurement == "interfaces") & (instance == "speed")
    factor = F.when(
        tag("factor").rlike(r"\A[0-9]{1,12}\z"), tag("factor").try_cast("bigint")
    )
    samples = (
        points.select("*", tag("interface"))
        .filter(
            (is_traffic | is_speed)
            & all_non_empty(*LINK_KEY)
            & present("sample_time", "point_value")
        )
        .groupBy(*LINK_KEY, "sample_time")
        .agg(
            last_written(instance == "tx").alias("tx"),
            last_written(instance == "rx").alias("rx"),
            last_written(is_speed, F.col("point_value") * factor).alias("bits"),
            F.bool_or(is_speed).alias("has_speed"),
        )
        # Wrap in a struct so that a speed with an unparseable factor overrides earlier speeds instead of being skipped.
        .withColumn("own_speed", F.when(F.col("has_speed"), F.struct("bits")))
    )
    with_previous = SlicedWindow(LINK_KEY, ["sample_time"]).previous(
        slice_by_time(samples, "sample_time", HOUR),
        tx_since=F.when(present("tx"), sample_time),
        rx_since=F.when(present("rx"), sample_time),
        earlier_speed=F.col("own_speed"),
    )
    return (
        with_previous.selectExpr(
            *LINK_KEY,
            "stack(2, 'tx', tx, tx_since, 'rx', rx, rx_since) AS (instance, bytes, since)",
            "sample_time",
            "coalesce(own_speed, earlier_speed).bits AS link_bits",
        )
        .filter(present("bytes"))
        .select(
            *LINK_KEY,
            "instance",
            "sample_time",
            _bit_rate().alias("bits_per_second"),
            "link_bits",
        )
        .withColumn(
            "utilisation",
            F.expr("if(link_bits > 0, bits_per_second / link_bits, NULL)"),
        )
    )


def _bit_rate() -> Column:
    elapsed_seconds = micros_between("since", "sample_time") / MICROS_PER_SECOND
    return F.when(
        elapsed_seconds <= MAX_RATE_GAP_SECONDS, 8 * F.col("bytes") / elapsed_seconds
    )
