"""Parse, validate and serialize envelopes (JSON messages containing records), and transform them for storage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import parse_record_time
from tallyfleet.functions.json_text import (
    format_json_array,
    format_json_object,
    json_number,
    json_string,
    with_json_object,
)
from tallyfleet.functions.maps import nested_literal, literal_map, drop_null_values
from tallyfleet.functions.text import null_to_empty
from tallyfleet.measurements import HOST_KEY, HOST_MEASUREMENTS, MEASUREMENTS
from tallyfleet.sources.schemas import ENVELOPE_JSON_SCHEMA

ENVELOPE_VERSION = 1

# Key order in published JSON.
ENVELOPE_MEMBERS = ("name", "version", "data")
RECORD_MEMBERS = ("time", "tag", "field")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages. Redeliveries are identical rows, so partial aggregation drops them before the shuffle."""
    return messages.distinct()


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse the `body` column and add `measurement`, `version`, `records` and `record_count`.

    All four are null unless the body is a JSON object with a non-empty `name` string and a `data` array.
    """
    name = F.nullif(json_string(F.col("envelope.name")), F.lit(""))
    data = F.col("envelope.data")
    is_readable = F.isnotnull("measurement")
    return (
        with_json_object(messages, "envelope", "body", ENVELOPE_JSON_SCHEMA)
        .withColumn("measurement", F.when(data.isNotNull(), name))
        .withColumns(
            {
                "version": F.when(is_readable, json_number(F.col("envelope.version"))),
                "records": F.when(is_readable, data),
                "record_count": F.when(is_readable, F.size(data)),
            }
        )
        .drop("envelope")
    )


def readable(parsed: DataFrame) -> DataFrame:
    """Return the messages whose body parsed as an envelope."""
    return parsed.filter(F.isnotnull("measurement"))


def unreadable(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed to parse, with their original columns."""
    return parsed.filter(F.isnull("measurement")).drop(
        "measurement", "version", "records", "record_count"
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Return one row per `record`, with its position in the message as `record_no`."""
    return parsed.select(
        "*", F.posexplode("records").alias("record_no", "record")
    ).drop("records", "body")


def find_invalid_time_records(parsed: DataFrame) -> DataFrame:
    """Return the records whose timestamp cannot be parsed, serialized as JSON."""
    records = explode_records(parsed).filter(
        parse_record_time(F.col("record.time")).isNull()
    )
    return records.select(
        "message_id", "record_no", "measurement", F.to_json("record").alias("record")
    )


def numeric_fields(fields: Column) -> Column:
    """Return the fields whose value is a JSON number."""
    return drop_null_values(
        F.transform_values(fields, lambda _, value: json_number(value))
    )


def to_points(parsed: DataFrame, zone: str = "Z") -> DataFrame:
    """Convert records to long format, with one point per numeric field.

    Host timestamps are parsed in `zone`; an invalid one gives a null `sample_time`.
    The field name becomes `instance`, so an existing `instance` tag is renamed to `interface`.
    """
    raw_tags = F.col("record.tag")

    def should_keep_tag(name: Column, value: Column) -> Column:
        is_overwritten = (name == "interface") & raw_tags["instance"].isNotNull()
        return value.isNotNull() & ~name.isin(*HOST_KEY) & ~is_overwritten

    tags = F.transform_keys(
        F.map_filter(raw_tags, should_keep_tag),
        lambda name, _: F.when(name == "instance", "interface").otherwise(name),
    )
    records = explode_records(parsed).select(
        "message_id",
        "record_no",
        "measurement",
        parse_record_time(F.col("record.time"), zone).alias("sample_time"),
        F.col("published_at").alias("ingest_time"),
        *[raw_tags[name].alias(name) for name in HOST_KEY],
        F.coalesce(tags, F.create_map()).alias("tags"),
        "record.field",
    )
    return records.select(
        "*", F.explode(numeric_fields(F.col("field"))).alias("instance", "point_value")
    ).drop("field")


def to_documents(parsed: DataFrame) -> DataFrame:
    """Convert each record to a (node, ip, info) document in the collection named after its measurement."""
    return explode_records(parsed).selectExpr(
        "message_id",
        "record_no",
        "measurement AS collection_name",
        "record.tag.node_name AS node",
        "record.tag.node_ip AS ip",
        "record AS info",
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten the `info` struct into `record_time`, string `tags` and numeric `fields`."""
    return documents.withColumns(
        {
            "record_time": F.col("info.time"),
            "tags": drop_null_values(F.col("info.tag")),
            "fields": numeric_fields(F.col("info.field")),
        }
    ).drop("info")


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return the document count, time range and field names per collection and IP address."""
    return (
        documents.select(
            "collection_name",
            null_to_empty("ip").alias("ip"),
            parse_record_time(F.col("info.time")).alias("time"),
            F.map_keys("info.field").alias("names"),
        )
        .select("*", F.posexplode_outer("names").alias("place", "name"))
        .groupBy("collection_name", "ip", "name")
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("document_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .groupBy("collection_name", "ip")
        .agg(
            F.sum("document_count").alias("document_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sort_array(F.collect_list("name")).alias("field_names"),
        )
    )


def parse_message_log(log_entries: DataFrame) -> DataFrame:
    """Parse message log entries, adding `measurement` (null if unreadable), `record_count` and `point_count`."""
    point_count = F.aggregate(
        "records",
        F.lit(0),
        lambda acc, record: acc + F.size(numeric_fields(record["field"])),
    )
    return (
        parse_envelopes(log_entries)
        .withColumn("point_count", point_count)
        .drop("records")
    )


def build_recovery_report(recovered: DataFrame) -> DataFrame:
    """Count entries, records and points per measurement; unreadable entries are grouped under the empty string."""
    return recovered.groupBy(null_to_empty("measurement").alias("measurement")).agg(
        F.count("*").alias("envelope_count"),
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("record_count", "point_count")
        ],
    )


def with_schema_issues(parsed: DataFrame) -> DataFrame:
    """Validate each message against its measurement's schema and add `issues`, a map of violation type to count."""

    def lookup_declared(names_by_measurement: dict[str, tuple[str, ...]]) -> Column:
        return F.try_element_at(
            nested_literal(names_by_measurement, "MAP<STRING, ARRAY<STRING>>"),
            "measurement",
        )

    def count_issues(find_issues: Callable[[Column], Column]) -> Column:
        def accumulate(acc: Column, record: Column) -> Column:
            return acc + F.coalesce(F.array_size(find_issues(record)), F.lit(0))

        return F.aggregate("records", F.lit(0).cast("bigint"), accumulate)

    tags = F.col("declared_tags")
    fields = F.col("declared_fields")
    counts = {
        "bad_version": ~F.col("version").eqNullSafe(ENVELOPE_VERSION),
        "unknown_measurement": tags.isNull(),
        "bad_time": F.size(
            F.filter("records.time", lambda time: parse_record_time(time).isNull())
        ),
        "bad_value": count_issues(
            lambda r: F.filter(
                F.map_values(r["field"]), lambda value: json_number(value).isNull()
            )
        ),
        "missing_tag": count_issues(
            lambda r: F.filter(tags, lambda name: null_to_empty(r["tag"][name]) == "")
        ),
        "extra_tag": count_issues(lambda r: F.array_except(F.map_keys(r["tag"]), tags)),
        "missing_field": count_issues(
            lambda r: F.array_except(
                fields, F.coalesce(F.map_keys(r["field"]), F.array())
            )
        ),
        "extra_field": count_issues(
            lambda r: F.array_except(F.map_keys(r["field"]), fields)
        ),
    }
    count_map = literal_map(
        {issue: count.cast("bigint") for issue, count in counts.items()}
    )
    issues = F.when(F.isnull("measurement"), literal_map({"unreadable": 1})).otherwise(
        count_map
    )
    return parsed.withColumns(
        {
            "declared_tags": lookup_declared(
                {
                    name: HOST_KEY + measurement.tags
                    for name, measurement in MEASUREMENTS.items()
                }
            ),
            "declared_fields": lookup_declared(
                {
                    measurement.name: measurement.fields
                    for measurement in HOST_MEASUREMENTS
                }
            ),
        }
    ).select(
        *parsed.columns,
        F.map_filter(issues, lambda _, count: count > 0).alias("issues"),
    )


def build_envelope_body(measurement: Column, records: Column) -> Column:
    """Serialize an array of (time, tag, field) records as a JSON envelope, omitting null struct fields."""
    envelope = F.struct(
        measurement.alias("name"),
        F.lit(ENVELOPE_VERSION).alias("version"),
        records.alias("data"),
    )
    return F.to_json(envelope, {"ignoreNullFields": "true"})


def build_merged_body(measurement: Column, data_arrays: Column) -> Column:
    """Merge several data arrays, each given as a compact JSON string, into one JSON envelope."""
    records = F.transform(
        data_arrays,
        lambda text: F.nullif(text.substr(F.lit(2), F.length(text) - 2), F.lit("")),
    )
    header = F.to_json(
        F.struct(measurement.alias("name"), F.lit(ENVELOPE_VERSION).alias("version"))
    )
    return F.concat(
        F.left(header, F.length(header) - 1),
        F.lit(',"data":['),
        F.array_join(records, ","),
        F.lit("]}"),
    )


def pretty_print_body(body: Column) -> Column:
    """Pretty-print a valid body for publishing: the same JSON value, with one key per line in a fixed order."""

    def format_compact(value: Column) -> Column:
        return F.coalesce(F.to_json(value), F.lit("null"))

    def format_object(
        value: Column,
        depth: int,
        format_member: Callable[[Column], Column],
        leading_keys: tuple[str, ...] = (),
    ):
        text = format_json_object(
            value.try_cast("MAP<STRING, VARIANT>"), depth, format_member, leading_keys
        )
        return F.coalesce(text, format_compact(value))

    def format_record(value: Column) -> Column:
        return format_object(
            value,
            2,
            lambda member: format_object(member, 3, format_compact),
            RECORD_MEMBERS,
        )

    def format_envelope_member(value: Column) -> Column:
        return F.coalesce(
            format_json_array(value.try_cast("ARRAY<VARIANT>"), 1, format_record),
            format_compact(value),
        )

    return format_object(
        F.try_parse_json(body), 0, format_envelope_member, ENVELOPE_MEMBERS
    )
