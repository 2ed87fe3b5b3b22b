"""Streaming point store with a directory of its time series."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import DatetimeLike
from tallyfleet.functions.text import null_to_empty
from tallyfleet.measurements import APPLICATION
from tallyfleet.operators import catalog, charts
from tallyfleet.operators.points import SERIES_KEYS, device_tags, filter_by_measurement
from tallyfleet.session import run_concurrently
from tallyfleet.sources.buckets import BucketedTable
from tallyfleet.sources.stores import point_store, with_ingest_date
from tallyfleet.sources.tables import save
from tallyfleet.streaming.job import StreamJob

INSTANCE_LISTINGS = {
    "measurement_instances": catalog.host_instances,
    "application_instances": catalog.counter_instances,
}


class SeriesDirectory(StreamJob):
    """Appends all points to the store and tracks each series' ingest time range, ingest dates and point count.

    The directory is updated incrementally from each batch. The `INSTANCE_LISTINGS` tables under `out_dir` are rebuilt
    from it whenever a batch contains a new series. Any job that reads points can use `out_dir` as its data directory.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.points = point_store(spark, f"{out_dir}/points")
        key_schema = ", ".join(f"{name} STRING" for name in SERIES_KEYS)
        self.series = BucketedTable(
            spark,
            f"{out_dir}/series",
            f"{key_schema}, first_time TIMESTAMP, last_time TIMESTAMP, days ARRAY<DATE>, point_count BIGINT",
            keys=sorted(SERIES_KEYS, key=lambda name: name != "node_ip"),
            merge=_merge_series_entries,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        appended_df = self.points.append(with_ingest_date(batch_df), batch_id)
        key_cols = [
            null_to_empty(name).alias(name)
            for name in ("measurement", "node_ip", "instance")
        ]
        entries = appended_df.groupBy(*key_cols, *device_tags()).agg(
            F.min("ingest_time").alias("first_time"),
            F.max("ingest_time").alias("last_time"),
            F.sort_array(F.collect_set("ingest_date")).alias("days"),
            F.count("*").alias("point_count"),
        )
        if not self.series.missing(
            self.series.upsert(entries, batch_id), batch_id
        ).isEmpty():
            run_concurrently(
                self.spark,
                *[partial(self._write_listing, name) for name in INSTANCE_LISTINGS],
            )

    def result(self) -> DataFrame:
        return self.series.read()

    def chart(
        self, measurement: str, node_ip: str, time_range: str, now: DatetimeLike
    ) -> DataFrame:
        """Build a measurement chart for one node, scanning only the date partitions the directory lists for it."""
        node_filter = F.col("node_ip") == node_ip
        days_df = (
            filter_by_measurement(self.series.unmerged(), measurement)
            .filter(node_filter)
            .select(F.explode("days").alias("day"))
        )
        points_df = self.points.read().filter(
            node_filter
            & F.col("ingest_date").isin(days_df.agg(F.collect_set("day")).first()[0])
        )
        if measurement == APPLICATION.name:
            return charts.counter_chart(points_df, time_range, now)
        return charts.build_host_chart(points_df, measurement, time_range, now)

    def _write_listing(self, name: str) -> None:
        save(INSTANCE_LISTINGS[name](self.series.unmerged()), f"{self.out_dir}/{name}")


def _merge_series_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*SERIES_KEYS).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"),
        F.sum("point_count").alias("point_count"),
    )
