"""Convert raw host readings into records and envelopes tagged with the host's identity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import format_record_time
from tallyfleet.functions.maps import drop_null_values
from tallyfleet.functions.text import (
    include_entries,
    null_to_empty,
    valid_regex_or_null,
)
from tallyfleet.measurements import HOST_KEY, HOST_MEASUREMENTS, Measurement
from tallyfleet.operators.configs import find_plugin_by_name
from tallyfleet.operators.envelopes import build_envelope_body
from tallyfleet.operators.joins import salted_join

# The tag that identifies the device, for the two measurements that have an include list.
DEVICE_TAG_BY_MEASUREMENT = {"filesystem": "device_name", "interfaces": "interface"}

# The only columns that sampling reads from a parsed configuration.
CONFIG_COLUMNS = ("agent_id", "readable", *HOST_KEY, "active_inputs")


def collect_records(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per record for active inputs and included devices, with tags and fields as maps."""

    def build_rows_sql(measurement: Measurement) -> str:
        tags = ", ".join(
            f"'{tag}', string(record.tag.`{tag}`)"
            for tag in (*HOST_KEY, *measurement.tags)
        )
        fields = ", ".join(
            f"'{field}', double(record.field.`{field}`)" for field in measurement.fields
        )
        row_sql = f"struct('{measurement.name}' AS measurement, record.record_no, map({tags}) tags, map({fields}) fields)"
        return f"coalesce(transform({measurement.name}, record -> {row_sql}), array())"

    return (
        _parse_readings(samples, configs)
        .selectExpr(
            "sample_id",
            "record_time",
            f"inline(concat({', '.join(map(build_rows_sql, HOST_MEASUREMENTS))}))",
        )
        .withColumns(
            {
                "tags": drop_null_values(F.col("tags")),
                "fields": drop_null_values(F.col("fields")),
            }
        )
        .select(
            "sample_id", "measurement", "record_no", "record_time", "tags", "fields"
        )
    )


def host_envelopes(samples: DataFrame, configs: DataFrame, *kept: str) -> DataFrame:
    """Build one envelope per sample and active input with a reading, even if all its devices are filtered out.

    `kept` lists passthrough columns: any of sample_id, sampled_at and the input's configured duration.
    """

    def build_envelope(name: str) -> Column:
        records = F.expr(
            f"transform({name}, record -> struct(record_time AS time, record.tag, record.field))"
        )
        envelope = F.struct(
            F.lit(name).alias("measurement"),
            F.size(name).alias("record_count"),
            build_envelope_body(F.lit(name), records).alias("body"),
            F.get(
                "durations", F.array_position("input_names", name).cast("int") - 1
            ).alias("duration"),
        )
        return F.when(F.isnotnull(name), envelope)

    envelopes = F.array_compact(
        F.array(
            *[build_envelope(measurement.name) for measurement in HOST_MEASUREMENTS]
        )
    )
    envelope_rows = _parse_readings(samples, configs).select(
        "agent_id", "sample_id", "sampled_at", F.inline(envelopes)
    )
    return envelope_rows.selectExpr(
        "agent_id",
        "sampled_at AS published_at",
        "measurement",
        "record_count",
        "body",
        *kept,
    )


def device_report(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """List every disk and interface that each agent has sampled, and whether it passes the include list."""
    device_exprs = [
        f"coalesce(transform({name}.{device_tag}, device -> struct('{name}' AS measurement, device)), array())"
        for name, device_tag in DEVICE_TAG_BY_MEASUREMENT.items()
    ]
    device = F.col("device")
    measurement = F.col("measurement")
    is_included = F.coalesce(
        *[
            F.when(measurement == name, _is_device_included(name, device))
            for name in DEVICE_TAG_BY_MEASUREMENT
        ]
    )
    return (
        samples.selectExpr("agent_id", f"inline(concat({', '.join(device_exprs)}))")
        .filter(device.isNotNull())
        .groupBy("agent_id", "measurement", "device")
        .agg(F.count("*").alias("reading_count"))
        .join(_get_sampling_settings(configs).hint("merge"), "agent_id")
        .filter(F.array_contains("input_names", measurement))
        .select(
            "agent_id",
            "measurement",
            "device",
            "reading_count",
            is_included.alias("included"),
        )
    )


def _get_sampling_settings(configs: DataFrame) -> DataFrame:
    """Select each agent's sampling settings. Patterns are validated here, once per agent rather than per reading."""

    def get_include_list(name: str) -> Column:
        return include_entries(
            find_plugin_by_name("active_inputs", name)["settings"]["include"]
        )

    return configs.filter("readable").select(
        "agent_id",
        "node_name",
        null_to_empty("node_ip").alias("node_ip"),
        F.col("active_inputs.name").alias("input_names"),
        F.col("active_inputs.duration").alias("durations"),
        F.transform(
            get_include_list("filesystem"), lambda pattern: valid_regex_or_null(pattern)
        ).alias("disk_patterns"),
        get_include_list("interfaces").alias("interface_names"),
    )


def _is_device_included(measurement: str, device: Column) -> Column:
    """Match disks by pattern and interfaces by name. Without an include list, no disks and all interfaces pass."""
    if measurement == "filesystem":
        return F.exists(
            "disk_patterns", lambda pattern: F.regexp_like(device, pattern)
        ).eqNullSafe(True)
    return F.isnull("interface_names") | F.array_contains(
        "interface_names", device
    ).eqNullSafe(True)


def _parse_readings(samples: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per sample with an array of typed records per measurement (null if inactive or not sampled)."""

    def build_records(measurement: Measurement) -> Column:
        name = measurement.name
        tags = ", ".join([*HOST_KEY, *[f"item.`{tag}`" for tag in measurement.tags]])
        fields = ", ".join(
            "1 AS heartbeat" if name == "node" else f"item.`{field}`"
            for field in measurement.fields
        )
        readings_sql = name if measurement.per_device else f"array({name})"
        record_sql = f"struct(place AS record_no, struct({tags}) AS tag, struct({fields}) AS field)"
        records = F.expr(f"transform({readings_sql}, (item, place) -> {record_sql})")
        if name in DEVICE_TAG_BY_MEASUREMENT:
            records = F.filter(
                records,
                lambda record: _is_device_included(
                    name, record["tag"][DEVICE_TAG_BY_MEASUREMENT[name]]
                ),
            )
        return F.when(
            F.isnotnull(name) & F.array_contains("input_names", name), records
        ).alias(name)

    return salted_join(
        samples, _get_sampling_settings(configs), ["agent_id"], by=["sample_id"]
    ).select(
        "sample_id",
        "agent_id",
        "sampled_at",
        "input_names",
        "durations",
        format_record_time("sampled_at").alias("record_time"),
        *map(build_records, HOST_MEASUREMENTS),
    )
