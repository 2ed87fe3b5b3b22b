"""A time-series sink that deduplicates resent samples before writing them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
)
from tallyfleet.functions.maps import sorted_entries
from tallyfleet.measurements import HOST_KEY
from tallyfleet.operators import envelopes
from tallyfleet.operators.joins import prefiltered, shuffle_join
from tallyfleet.operators.points import ingested_between
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import materialize
from tallyfleet.sources.stores import append_in_order, envelope_queue, point_store
from tallyfleet.sources.tables import COMPACTION_FAN_IN
from tallyfleet.streaming.stateful import StatefulJob, with_guarded_watermark

_SAMPLE_KEYS = (
    "measurement",
    *HOST_KEY,
    "instance",
    "sample_time",
    "tags",
    "point_value",
)


class SampleDeduplicator(StatefulJob):
    """Extracts points from envelopes, deduplicates them and appends them to the point store.

    A point is `checked` if it was sampled within `check_seconds` of being published. Checked points are duplicates if
    their series, tags, sample time and value match, regardless of the source message. Other points are deduplicated
    only across redeliveries of the same message.

    The state store holds a fingerprint of each recent point and evicts it once an in-order queue can deliver no more
    duplicates. Older points, such as those from a restored file, are looked up in the point store, so input may arrive
    in any order. A future-dated point stays in state until its time is reached and does not make other points late.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        check_seconds: int = HOUR,
        zone: str = "Z",
    ):
        if check_seconds < 0:
            raise ValueError("the time limit for checking must not be negative")
        super().__init__(spark, out_dir)
        self.check_seconds = check_seconds
        self.zone = zone
        self.points = point_store(spark, f"{out_dir}/points", "checked BOOLEAN")
        self.quarantine = envelope_queue(
            spark, f"{out_dir}/quarantine/unreadable", fan_in=COMPACTION_FAN_IN
        )

    def flows(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        # Allow for clock skew in both directions: one host may be `check_seconds` ahead and another as far behind.
        watermarked_df = with_guarded_watermark(
            self._points(stream_df), "event_time", 2 * self.check_seconds + 1
        )
        return {
            "fresh": watermarked_df.dropDuplicatesWithinWatermark(["identity"]),
            "messages": stream_df,
        }

    def store(self, batch_id: int, fresh: DataFrame, messages: DataFrame) -> None:
        def append_points() -> None:
            points_df = fresh.unionByName(self._unstored_old_points(messages, batch_id))
            append_in_order(self.points, points_df, points_df.count(), batch_id)

        malformed_df = envelopes.unreadable(
            envelopes.parse_envelopes(messages)
        ).distinct()
        run_concurrently(
            self.spark,
            append_points,
            lambda: self.quarantine.append(malformed_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.points.read().select(
            *_SAMPLE_KEYS, "checked", "message_id", "ingest_time"
        )

    def _points(self, messages: DataFrame) -> DataFrame:
        is_checked = (
            F.abs(micros_between("sample_time", "ingest_time"))
            <= self.check_seconds * MICROS_PER_SECOND
        )
        points_df = envelopes.to_points(envelopes.parse_envelopes(messages), self.zone)
        # Duplicates share an event time, so they are either all tracked in state or all behind the watermark.
        event_time = F.when(is_checked, F.col("sample_time")).otherwise(
            F.col("ingest_time")
        )
        with_event_time_df = points_df.withColumns(
            {"checked": is_checked.eqNullSafe(True), "event_time": event_time}
        )
        return with_event_time_df.withColumn("identity", _sample_fingerprint())

    def _unstored_old_points(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct points the stateful operator dropped as late, excluding those stored by earlier batches."""
        watermark = self.watermark(batch_id)
        margin_us = self.check_seconds * MICROS_PER_SECOND
        possibly_late_df = messages.filter(
            F.col("published_at") <= add_seconds(watermark, self.check_seconds)
        )
        late_df = self._points(possibly_late_df).filter(
            F.col("event_time") <= watermark
        )
        first_us, last_us = late_df.agg(
            *[F.unix_micros(agg_fn("event_time")) for agg_fn in (F.min, F.max)]
        ).first()
        if first_us is None:
            return late_df.limit(0)
        stored_df = self.points.read(batch_id)
        stored_fingerprints_df = stored_df.filter(
            ingested_between(stored_df, first_us - margin_us, last_us + margin_us)
        ).select(_sample_fingerprint())
        deduplicated_df = materialize(late_df.dropDuplicates(["identity"]))
        candidate_matches_df = prefiltered(
            stored_fingerprints_df, deduplicated_df, ["identity"]
        )
        return materialize(
            shuffle_join(
                deduplicated_df, candidate_matches_df, ["identity"], "left_anti"
            )
        )


def _sample_fingerprint() -> Column:
    """Build the SHA-256 deduplication key. JSON distinguishes null from empty strings; adding zero normalizes -0.0."""
    sample_key = F.struct(
        "measurement",
        *HOST_KEY,
        "instance",
        F.unix_micros("sample_time").alias("sample_us"),
        sorted_entries("tags").alias("tags"),
        (F.col("point_value") + 0.0).alias("point_value"),
    )
    record_key = F.struct("message_id", "record_no", "instance")
    canonical_json = F.when(F.col("checked"), F.to_json(sample_key)).otherwise(
        F.to_json(record_key)
    )
    return F.unhex(F.sha2(canonical_json, 256)).alias("identity")
