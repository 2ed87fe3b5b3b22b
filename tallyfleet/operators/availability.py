"""Module availability (time up, degraded or down) and per-agent sample loss.

Availability is computed from state changes. Modules are hash-partitioned into tiles, and a node's changes are sent
once to each tile that needs them, so a node shared by many modules is not replicated per module. An instance or module
with many members is first pre-aggregated, by time slice, into a single member: any node is alive if that holds for any
member, and all nodes are alive if that holds for all members. An instance reported by the whole fleet therefore costs
no more than its own instance-node pairs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    DatetimeLike,
    epoch_micros,
    floor_to_multiple,
)
from tallyfleet.functions.text import present
from tallyfleet.measurements import APPLICATION, HOST_KEY
from tallyfleet.operators.configs import find_plugin_by_name, with_faults
from tallyfleet.operators.health import SILENCE_SECONDS
from tallyfleet.operators.joins import salted_join, shuffle_join, spread_join
from tallyfleet.operators.ordered import SlicedWindow, slice_by_time, with_slice_key
from tallyfleet.operators.points import filter_by_measurement, ingested_between
from tallyfleet.operators.tree import PATH_COLUMNS, holdings
from tallyfleet.session import add_package_to_worker_path, get_shuffle_partitions
from tallyfleet.sources.folders import materialize

REPORT_DAYS = 30

# A gap of more than this many intervals means that the agent was not running.
PAUSE_INTERVALS = 10

_SLICE_SECONDS = 10 * MINUTE

# Groups with more members than this are pre-aggregated before tile assignment.
_MOST_MEMBERS = 64
_TILE_CHANGES = 500_000


def module_availability(
    entries: DataFrame,
    mapping: DataFrame,
    points: DataFrame,
    now: DatetimeLike,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Return the time spent in each state per module and UTC day, over the `days` before `now`.

    Only modules with a mapped node are included. A module is up while all its nodes are alive, and down while none is.
    `outage_count` is the number of contiguous down periods within the day.
    """
    if days < 1:
        raise ValueError("the report covers at least one day")
    end_us = epoch_micros(now)
    start_us = end_us - days * DAY * MICROS_PER_SECOND
    day_us = DAY * MICROS_PER_SECOND
    day_boundaries = np.array(
        [
            start_us,
            *range(start_us - start_us % day_us + day_us, end_us, day_us),
            end_us,
        ]
    )
    node_member = F.concat(F.lit("@"), "node_ip").alias("member")
    requires_all = F.explode(F.lit([False, True])).alias("of_all")
    changes = materialize(
        _node_state_changes(points, start_us, end_us).select(
            node_member, requires_all, "at_us", "change"
        )
    )
    instance_members, changes = _collapse_large_groups(
        mapping.select("instance", node_member), changes, ["instance"]
    )
    memberships = materialize(
        spread_join(holdings(entries), instance_members, ["instance"], by=PATH_COLUMNS)
        .drop("instance")
        .distinct()
    )
    daily_durations = _daily_state_durations(
        *_collapse_large_groups(memberships, changes, PATH_COLUMNS), day_boundaries
    )

    up_us, down_us, total_us = map(F.col, ("up_micros", "down_micros", "length"))
    return daily_durations.select(
        *PATH_COLUMNS,
        F.date_from_unix_date(
            (floor_to_multiple(F.col("opens"), day_us) / day_us).cast("int")
        ).alias("day"),
        up_us,
        (total_us - up_us - down_us).alias("degraded_micros"),
        down_us,
        ((total_us - down_us) / total_us).alias("availability"),
        "outage_count",
    )


def count_missing_samples(configs: DataFrame, points: DataFrame) -> DataFrame:
    """Count stored and missing samples for each periodic host input that a validly configured agent routes to tsdb.

    Unless a gap is a pause, its missing count is its length in intervals, rounded half up, minus one. Gaps are
    aggregated once per series and evaluated once per distinct sampling interval, however many agents share that series.
    """
    series_keys = ["measurement", *HOST_KEY]
    duration = F.col("duration_seconds")
    inputs = materialize(
        with_faults(configs)
        .where("size(faults) = 0")
        .select(
            "agent_id",
            *HOST_KEY,
            find_plugin_by_name("active_outputs", "tsdb").alias("tsdb"),
            F.inline("active_inputs"),
        )
        .where(
            f"duration > 0 AND name != '{APPLICATION.name}' AND array_contains(tsdb.routed, name)"
        )
        .selectExpr(
            "agent_id", "name AS measurement", *HOST_KEY, "duration AS duration_seconds"
        )
    )
    samples = (
        points.where(present(*series_keys, "sample_time"))
        .select(*series_keys, "sample_time")
        .distinct()
    )
    sample_us = F.unix_micros("sample_time")
    gaps = (
        SlicedWindow(series_keys, ["sample_time"])
        .previous(
            slice_by_time(samples, "sample_time", _SLICE_SECONDS), previous_us=sample_us
        )
        .groupBy(*series_keys, (sample_us - F.col("previous_us")).alias("gap_us"))
        .agg(F.count("*").alias("samples"), F.max("sample_time").alias("last_sample"))
    )
    gap = F.col("gap_us")
    interval = duration.cast("bigint") * MICROS_PER_SECOND
    missed_per_gap = F.greatest(
        F.call_function("div", 2 * gap + interval, 2 * interval) - 1, F.lit(0)
    )
    is_pause = gap > PAUSE_INTERVALS * interval
    sample_stats = (
        salted_join(
            gaps, inputs.drop("agent_id").distinct(), series_keys, by=["gap_us"]
        )
        .groupBy(*series_keys, duration)
        .agg(
            F.sum("samples").alias("sample_count"),
            F.sum(F.when(is_pause, F.col("samples"))).alias("pause_count"),
            F.sum(F.when(~is_pause, missed_per_gap * F.col("samples"))).alias(
                "missed_count"
            ),
            F.max("last_sample").alias("last_sample"),
        )
    )
    count_cols = ["sample_count", "pause_count", "missed_count"]
    loss_ratio = F.try_divide(
        "missed_count", F.expr("missed_count + sample_count")
    ).alias("loss_share")
    joined = spread_join(
        inputs,
        sample_stats,
        [*series_keys, "duration_seconds"],
        by=["agent_id"],
        how="left",
    ).fillna(0, count_cols)
    return joined.select(
        "agent_id", "measurement", duration, *count_cols, loss_ratio, "last_sample"
    )


def _node_state_changes(points: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Return a `change` of 1 when a node comes up and -1 when it goes down, clamping earlier times to `start_us`.

    Heartbeats are first aggregated to one row per node and minute, so the time range bounds the size of each sort.
    """
    timeout_us = SILENCE_SECONDS * MICROS_PER_SECOND
    ingest_us = F.unix_micros("ingest_time")
    node_window = Window.partitionBy("node_ip").orderBy("first_us")
    overlaps_previous = (
        (F.lag("until_us").over(node_window) >= F.col("first_us"))
        .eqNullSafe(True)
        .alias("continues")
    )
    overlaps_next = (
        (F.lead("first_us").over(node_window) <= F.col("until_us"))
        .eqNullSafe(True)
        .alias("is_continued")
    )
    return (
        filter_by_measurement(points, "node")
        .where(
            present("node_ip") & ingested_between(points, start_us - timeout_us, end_us)
        )
        .groupBy("node_ip", floor_to_multiple(ingest_us, timeout_us))
        .agg(
            F.min(ingest_us).alias("first_us"),
            (F.max(ingest_us) + timeout_us).alias("until_us"),
        )
        .select("node_ip", "first_us", "until_us", overlaps_previous, overlaps_next)
        .selectExpr(
            "node_ip",
            "stack(2, if(continues, NULL, first_us), 1, if(is_continued, NULL, until_us), -1) AS (at_us, change)",
        )
        .where(F.col("at_us") < end_us)
        .withColumn("at_us", F.greatest("at_us", F.lit(start_us)))
    )


def _aggregate_group_changes(
    changes: DataFrame,
    memberships: DataFrame,
    member_col: str,
    group_keys: Sequence[str],
) -> DataFrame:
    """Roll member state changes up to groups. A group is alive if all members are (`of_all`), or otherwise if any is."""
    keys = [*group_keys, "of_all"]
    member_changes = spread_join(memberships, changes, [member_col], by=group_keys)
    net_changes = materialize(
        member_changes.groupBy(*keys, "at_us")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    sliced = with_slice_key(
        net_changes,
        floor_to_multiple(F.col("at_us"), _SLICE_SECONDS * MICROS_PER_SECOND),
    )
    alive_counts = SlicedWindow(keys, ["at_us"]).running_total(
        sliced, "change", "alive"
    )
    with_group_size = salted_join(
        alive_counts,
        memberships.groupBy(*group_keys).agg(F.count("*").alias("members")),
        group_keys,
        by=["at_us"],
    )
    threshold = F.when(F.col("of_all"), F.col("members")).otherwise(1)
    alive_count = F.col("alive")
    change = (alive_count >= threshold).cast("int") - (
        alive_count - F.col("change") >= threshold
    ).cast("int")
    return with_group_size.select(*keys, "at_us", change.alias("change")).where(
        "change != 0"
    )


def _collapse_large_groups(
    memberships: DataFrame, changes: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the memberships and state changes with each large group collapsed into one synthetic member."""
    large_groups = materialize(
        memberships.groupBy(*group_keys).count().where(F.col("count") > _MOST_MEMBERS)
    )
    if large_groups.isEmpty():
        return memberships, changes
    flagged = materialize(
        salted_join(memberships, large_groups, group_keys, by=["member"], how="left")
    )
    small_group_members, large_group_members = (
        flagged.where(predicate("count")).drop("count")
        for predicate in (F.isnull, F.isnotnull)
    )
    synthetic_member = F.to_json(F.struct(*group_keys)).alias("member")
    group_changes = materialize(
        _aggregate_group_changes(
            changes, large_group_members, "member", group_keys
        ).select(synthetic_member, "of_all", "at_us", "change")
    )
    return small_group_members.unionByName(
        large_groups.select(*group_keys, synthetic_member)
    ), changes.unionByName(group_changes)


def _daily_state_durations(
    memberships: DataFrame, changes: DataFrame, day_boundaries: np.ndarray
) -> DataFrame:
    """Compute the `_sweep_state_changes` metrics for each module and each day delimited by `day_boundaries`."""
    metric_cols = ("opens", "length", "up_micros", "down_micros", "outage_count")

    def sweep_tile(tile_modules: pa.Table, tile_changes: pa.Table) -> pa.Table:
        at_us, requires_all, change = (
            tile_changes[name].to_numpy() for name in ("at_us", "of_all", "change")
        )
        events = np.column_stack([at_us, change * ~requires_all, change * requires_all])
        indices_by_member = (
            tile_changes.select(["member"]).to_pandas().groupby("member").indices
        )
        daily_metrics = [
            _sweep_state_changes(
                [events[indices_by_member.get(member, [])] for member in members],
                day_boundaries,
            )
            for members in tile_modules["members"].to_pylist()
        ]
        paths = tile_modules.select(PATH_COLUMNS).take(
            np.repeat(np.arange(len(tile_modules)), len(day_boundaries) - 1)
        )
        return pa.table(
            [*paths.columns, *np.hstack(daily_metrics)], [*PATH_COLUMNS, *metric_cols]
        )

    add_package_to_worker_path(memberships.sparkSession)
    n_changes, n_members = changes.agg(
        F.count("*"), F.approx_count_distinct("member")
    ).first()
    n_tiles = max(
        get_shuffle_partitions(memberships),
        memberships.count() * n_changes // max(n_members, 1) // _TILE_CHANGES,
    )
    tiled = memberships.withColumn(
        "tile", F.pmod(F.xxhash64(*PATH_COLUMNS), F.lit(n_tiles))
    )
    modules = tiled.groupBy("tile", *PATH_COLUMNS).agg(
        F.collect_list(F.coalesce("member", F.lit(""))).alias("members")
    )
    member_tiles = tiled.groupBy("member").agg(F.collect_set("tile").alias("tiles"))
    replicated_changes = (
        shuffle_join(changes, member_tiles, ["member"])
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    schema = ", ".join(
        [
            *[f"{name} STRING" for name in PATH_COLUMNS],
            *[f"{name} BIGINT" for name in metric_cols],
        ]
    )
    return (
        modules.groupBy("tile")
        .cogroup(replicated_changes.groupBy("tile"))
        .applyInArrow(sweep_tile, schema)
    )


def _sweep_state_changes(
    member_events: list[np.ndarray], day_boundaries: np.ndarray
) -> np.ndarray:
    """Return a module's day start, day length, uptime, downtime and outage count, each as a row with a value per day.

    `member_events` has one array per member, with rows of (timestamp, any-node-alive delta, all-nodes-alive delta).
    """
    events = np.concatenate([np.outer(day_boundaries, [1, 0, 0]), *member_events])
    at_us, any_alive_delta, all_alive_delta = events[
        events[:, 0].argsort(kind="stable")
    ].T
    durations = np.diff(at_us)
    nonzero_idx = durations.nonzero()[0]
    is_down = any_alive_delta.cumsum()[nonzero_idx] == 0
    is_up = all_alive_delta.cumsum()[nonzero_idx] == len(member_events)
    day_start_idx = at_us[nonzero_idx].searchsorted(day_boundaries[:-1])
    is_outage_start = is_down & ~np.roll(is_down, 1)
    is_outage_start[day_start_idx] = is_down[day_start_idx]
    daily_totals = np.add.reduceat(
        [
            is_up * durations[nonzero_idx],
            is_down * durations[nonzero_idx],
            is_outage_start,
        ],
        day_start_idx,
        axis=1,
    )
    return np.vstack([day_boundaries[:-1], np.diff(day_boundaries), daily_totals])
