"""Counter datagrams: strict parsing of key|integer payloads, ten-second aggregation and application envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import bucket_start, format_record_time, add_seconds
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.configs import find_plugin_by_name
from tallyfleet.operators.envelopes import build_envelope_body
from tallyfleet.operators.joins import salted_join

MAX_PAYLOAD_BYTES = 4096
FLUSH_SECONDS = 10
TRANSPORTS = ("udp", "unix")

# A cast alone would also accept surrounding whitespace and newlines.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def encode_counter_payload(key: Column, amount: Column) -> Column:
    """Encode a counter increment as a key|amount payload, or null if it exceeds `MAX_PAYLOAD_BYTES`."""
    payload = F.concat(key, F.lit("|"), amount.cast("bigint").cast("string"))
    return F.when(F.octet_length(payload) <= MAX_PAYLOAD_BYTES, payload)


def parse_datagrams(datagrams: DataFrame) -> DataFrame:
    """Add `status` (ok or the rejection reason) and, for valid rows, `counter_key` and `amount`."""
    payload_size = F.octet_length("payload")
    key = F.substring_index("payload", "|", 1)
    raw_amount = F.substring_index("payload", "|", -1)
    status = (
        F.when(F.isnull("payload"), "missing")
        .when(payload_size > MAX_PAYLOAD_BYTES, "too_long")
        .when(
            F.octet_length(key) + 1 + F.octet_length(raw_amount) != payload_size,
            "bad_shape",
        )
        .when(~raw_amount.rlike(_INTEGER_PATTERN), "bad_number")
        .when(raw_amount.try_cast("bigint").isNull(), "out_of_range")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return datagrams.withColumn("status", status).withColumns(
        {
            "counter_key": F.when(is_valid, key),
            "amount": F.when(is_valid, raw_amount.try_cast("bigint")),
        }
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed datagrams that passed validation."""
    return parsed.filter(F.col("status") == "ok")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the datagrams that failed validation, with their original columns and `status`."""
    return parsed.filter(F.col("status") != "ok").drop("counter_key", "amount")


def exact_amount_sum() -> Column:
    """Sum `amount` as a decimal to avoid 64-bit integer overflow."""
    return F.sum(F.col("amount").cast("decimal(28, 0)")).alias("total")


def aggregate_flush_windows(
    parsed: DataFrame,
    sender_cols: Sequence[str],
    window_seconds: int = FLUSH_SECONDS,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute `total`, `datagram_count` and `extra_aggs` per sender, key and window; `flush_time` is the window end."""
    flush_time = add_seconds(
        bucket_start("received_at", window_seconds), window_seconds
    ).alias("flush_time")
    return (
        filter_accepted(parsed)
        .groupBy(*sender_cols, "counter_key", flush_time)
        .agg(
            exact_amount_sum(),
            F.count("*").alias("datagram_count"),
            *_alias_aggregates(extra_aggs),
        )
    )


def build_application_envelopes(
    totals: DataFrame, sender_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Build one envelope per sender and flush, with one record per counter key, plus any `extra_aggs` columns.

    `totals` must also contain the host key columns.
    """
    flushes = totals.groupBy(
        *dict.fromkeys([*sender_cols, *HOST_KEY]), "flush_time"
    ).agg(
        F.sort_array(F.collect_list(F.struct("counter_key", "total"))).alias(
            "counters"
        ),
        *_alias_aggregates(extra_aggs),
    )
    records = F.transform(
        "counters",
        lambda counter: F.struct(
            "time",
            F.struct(*HOST_KEY).alias("tag"),
            F.create_map(counter["counter_key"], counter["total"]).alias("field"),
        ),
    )
    return flushes.withColumn("time", format_record_time("flush_time")).select(
        *sender_cols,
        F.col("flush_time").alias("published_at"),
        F.lit(APPLICATION.name).alias("measurement"),
        F.size("counters").alias("record_count"),
        build_envelope_body(F.lit(APPLICATION.name), records).alias("body"),
        *extra_aggs,
    )


def parse_payload_lines(lines: DataFrame, configs: DataFrame) -> DataFrame:
    """Parse each payload according to its agent's config.

    `status` is the first that applies of no_config, not_listening, rejected and ok.
    """
    settings = find_plugin_by_name("active_inputs", APPLICATION.name)["settings"]
    transports = F.array(
        *[F.when(settings[f"{name}_address"].isNotNull(), name) for name in TRANSPORTS]
    )
    agents = configs.filter("readable").select(
        "agent_id", F.array_compact(transports).alias("transports")
    )
    status = (
        F.when(F.isnull("transports"), "no_config")
        .when(~F.array_contains("transports", F.col("transport")), "not_listening")
        .when(F.col("status") != "ok", "rejected")
        .otherwise("ok")
    )
    # An agent may send the same payload any number of times, so salt by input position to avoid skew.
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id())
    joined = salted_join(numbered, agents, ["agent_id"], by=["line_no"], how="left")
    return (
        parse_datagrams(joined)
        .withColumn("status", status)
        .drop("transports", "line_no")
    )


def summarize_payload_lines(parsed_lines: DataFrame) -> DataFrame:
    """Count lines per agent, transport and status; valid lines are also grouped by counter key and summed."""
    is_valid = F.col("status") == "ok"
    return (
        parsed_lines.withColumn("amount", F.when(is_valid, F.col("amount")))
        .groupBy(
            "agent_id",
            "transport",
            "status",
            F.when(is_valid, F.col("counter_key")).otherwise("").alias("counter_key"),
        )
        .agg(F.count("*").alias("line_count"), exact_amount_sum())
    )


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
