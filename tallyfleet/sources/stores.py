"""Storage layouts for points, documents, messages, queued envelopes, catalogs and the view tree."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.clock import utc_date
from tallyfleet.operators.envelopes import parse_envelopes, to_points
from tallyfleet.operators.keyed import latest
from tallyfleet.operators.points import SERIES_KEYS
from tallyfleet.operators.tree import ENTRY_KEYS
from tallyfleet.sources.buckets import BucketedTable
from tallyfleet.sources.lookups import SMALL_PAGE_OPTIONS
from tallyfleet.sources.schemas import DOCUMENT_JSON_SCHEMA, TABLE_SCHEMAS
from tallyfleet.sources.tables import (
    COMPACTION_FAN_IN,
    AppendTable,
    RetractableTable,
    SnapshotTable,
)

# Chart queries filter on one measurement and a date range.
POINT_PARTITION_COLUMNS = ("measurement", "ingest_date")

# Data skipping for single-node chart queries: sorted files with small pages, plus a Bloom filter to prune whole
# row groups. Parquet only writes the Bloom filter for columns that are not dictionary-encoded.
NODE_SORTED_LAYOUT = {
    "sort_by": ["node_ip"],
    "options": {
        "parquet.page.row.count.limit": "2000",
        "parquet.enable.dictionary#node_ip": "false",
        "parquet.bloom.filter.enabled#node_ip": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2**17),
    },
}

# Record delimiter for message logs. A single entry may span multiple lines.
ENTRY_DELIMITER = "\r\n"


class MessageStore(AppendTable):
    """Append-only table of rows derived from messages. Reads exclude rows from superseded messages."""

    def replace_messages(self, messages: DataFrame, batch_id: int) -> None:
        """Write tombstones for the IDs in the optional `replaces` column. They apply once the batch is appended."""
        if "replaces" in messages.columns:
            replaced_ids = messages.selectExpr("replaces AS message_id").dropna()
            if not replaced_ids.isEmpty():
                self._replaced.append(replaced_ids, batch_id)

    def corrects(self, batch_id: int) -> bool:
        """Return whether the batch replaces any message."""
        return self._replaced.holds(batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        rows = super().read(before)
        if not self._replaced.commits():
            return rows
        next_batch_id = self.last_batch() + 1
        replaced_ids = self._replaced.read(
            next_batch_id if before is None else min(before, next_batch_id)
        )
        return rows.join(replaced_ids, "message_id", "left_anti").select(rows.columns)

    @cached_property
    def _replaced(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.path}/_replaced",
            "message_id BIGINT",
            fan_in=COMPACTION_FAN_IN,
        )


def with_ingest_date(points: DataFrame) -> DataFrame:
    """Add the `ingest_date` partition column, the UTC date of `ingest_time`."""
    return points.withColumn("ingest_date", utc_date("ingest_time"))


def save_points(points: DataFrame, path: str, sort_by_node: bool = False) -> DataFrame:
    """Write a new points snapshot, partitioned by measurement and date, and return the stored rows.

    With `sort_by_node`, the write takes about a third longer, but single-node queries can skip most of each file.
    """
    dated_points = with_ingest_date(points)
    layout = NODE_SORTED_LAYOUT if sort_by_node else {}
    return SnapshotTable(
        points.sparkSession,
        path,
        dated_points.schema,
        POINT_PARTITION_COLUMNS,
        **layout,
    ).replace(dated_points)


def point_store(spark: SparkSession, path: str, *further_columns: str) -> MessageStore:
    """Return the live points table, partitioned by measurement and date and sorted by node.

    Points parsed from an envelope carry their source `message_id` and `record_no`.
    """
    schema = ", ".join(
        [
            TABLE_SCHEMAS["points"],
            "ingest_date DATE, message_id BIGINT, record_no INT",
            *further_columns,
        ]
    )
    return MessageStore(
        spark,
        path,
        schema,
        POINT_PARTITION_COLUMNS,
        fan_in=COMPACTION_FAN_IN,
        followed=True,
        **NODE_SORTED_LAYOUT,
    )


def append_points(
    store: MessageStore, messages: DataFrame, batch_id: int, time_zone: str = "Z"
) -> DataFrame:
    """Convert raw or parsed messages to points, then append and return them. Scans `messages` three times."""

    def extract_points(sorted_messages: DataFrame) -> DataFrame:
        return to_points(
            (
                sorted_messages
                if "records" in messages.columns
                else parse_envelopes(sorted_messages)
            ),
            time_zone,
        )

    store.replace_messages(messages, batch_id)
    # Upper bound on the point count: each point takes at least four bytes of a message body.
    max_points = (messages.agg(F.sum(F.octet_length("body"))).first()[0] or 0) // 4
    return append_in_order(store, messages, max_points, batch_id, extract_points)


def append_in_order(
    store: AppendTable,
    rows: DataFrame,
    max_points: int,
    batch_id: int,
    extract_points: Callable[[DataFrame], DataFrame] = lambda points: points,
) -> DataFrame:
    """Append rows as points, assigning increasing point IDs ordered by batch, `message_id` and `record_no`.

    IDs are not consecutive: each range partition reserves `max_points` IDs, an upper bound on the batch's point count.
    """
    sort_columns = [
        name for name in ("message_id", "record_no") if name in rows.columns
    ]
    points = extract_points(
        rows.repartitionByRange("message_id").sortWithinPartitions(sort_columns)
    )
    row_offset = F.monotonically_increasing_id() % 2**33
    point_id = (
        store.next_id("point_id")
        + F.spark_partition_id().cast("bigint") * max_points
        + row_offset
    )
    return store.append(
        with_ingest_date(points).withColumn("point_id", point_id), batch_id
    )


def tier_store(spark: SparkSession, base_dir: str) -> SnapshotTable:
    """Return the table of downsampled tiers, partitioned by bucket width and measurement."""
    series_ddl = ", ".join(f"{name} STRING" for name in SERIES_KEYS)
    aggregates_ddl = "point_count BIGINT, sum_value DOUBLE, max_value DOUBLE"
    schema = (
        f"bucket_seconds INT, {series_ddl}, bucket_start TIMESTAMP, {aggregates_ddl}"
    )
    return SnapshotTable(
        spark,
        f"{base_dir}/tiers",
        schema,
        ["bucket_seconds", "measurement"],
        ["bucket_start"],
    )


def line_export_store(spark: SparkSession, base_dir: str) -> SnapshotTable:
    """Return the table of points exported as text lines."""
    return SnapshotTable(spark, f"{base_dir}/lines", "line STRING", format="text")


def document_store(spark: SparkSession, path: str) -> MessageStore:
    """Return the table of nested JSON documents, partitioned by collection."""
    schema = f"message_id BIGINT, record_no INT, collection_name STRING, {DOCUMENT_JSON_SCHEMA}"
    return MessageStore(
        spark,
        path,
        schema,
        ["collection_name"],
        format="json",
        fan_in=COMPACTION_FAN_IN,
    )


def message_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the text log of published messages, partitioned by destination. Readers split on `ENTRY_DELIMITER`."""
    schema = "body STRING, destination STRING"
    return AppendTable(
        spark,
        path,
        schema,
        ["destination"],
        format="text",
        options={"lineSep": ENTRY_DELIMITER},
    )


def envelope_queue(
    spark: SparkSession, path: str, further_columns: str = "", **layout
) -> MessageStore:
    """Return the queue of raw messages, using the input schema of the envelope streams."""
    return MessageStore(
        spark,
        path,
        ", ".join(filter(None, [TABLE_SCHEMAS["envelopes"], further_columns])),
        **layout,
    )


def datagram_quarantine(
    spark: SparkSession, path: str, source_table: str = "datagrams"
) -> AppendTable:
    """Return the quarantine table of rejected datagrams, with the rejection reason in `status`."""
    return AppendTable(
        spark,
        path,
        f"{TABLE_SCHEMAS[source_table]}, status STRING",
        fan_in=COMPACTION_FAN_IN,
    )


def synced_nodes(spark: SparkSession, path: str) -> BucketedTable:
    """Return the stream-maintained node catalog, deduplicated to the highest-`rank` row per node."""
    schema = f"{TABLE_SCHEMAS['node_catalog']}, rank ARRAY<BIGINT>"
    return BucketedTable(
        spark,
        path,
        schema,
        keys=["node_ip"],
        merge=lambda rows: latest(rows, ["node_ip"], ["rank"]),
    )


def synced_instances(spark: SparkSession, path: str) -> BucketedTable:
    """Return the stream-maintained instance catalog."""
    return BucketedTable(
        spark, path, TABLE_SCHEMAS["instance_catalog"], keys=["instance"]
    )


def synced_mapping(spark: SparkSession, path: str) -> BucketedTable:
    """Return the stream-maintained instance-to-node mapping; `is_new` flags pairs inserted by the stream.

    It is bucketed on both columns to avoid skew, since one instance or IP may account for a large share of all pairs.
    """
    return BucketedTable(
        spark,
        path,
        f"{TABLE_SCHEMAS['instance_mapping']}, is_new BOOLEAN",
        keys=["instance", "node_ip"],
    )


def synced_tree(spark: SparkSession, path: str) -> RetractableTable:
    """Return the stream-maintained view tree, sorted by entry path."""
    return RetractableTable(
        spark,
        path,
        TABLE_SCHEMAS["view_entries"],
        keys=ENTRY_KEYS,
        sort_by=ENTRY_KEYS,
        options=SMALL_PAGE_OPTIONS,
    )
