"""Point-in-time views of the catalogs and the tree, used to answer each read request as of its request time."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.catalog import (
    NAME_COLUMNS,
    PAIR_KEY,
    catalog_deletes,
    to_mapping_rows,
    to_node_rows,
)
from tallyfleet.operators.joins import prefiltered, spread_join
from tallyfleet.operators.ordered import as_of_join, with_running_max
from tallyfleet.operators.points import filter_identified_counters, filter_heartbeats
from tallyfleet.operators.replay import ReplayResult
from tallyfleet.operators.requests import answer_mappings, answer_tree_lookups
from tallyfleet.operators.spans import point_in_time_join
from tallyfleet.operators.tree import ENTRY_KEYS
from tallyfleet.operators.wildcards import WILDCARD
from tallyfleet.sources.folders import materialize

# Sentinel timestamp for stored rows, so they sort before any point or command.
_MIN_TIMESTAMP_SQL = "TIMESTAMP '0001-01-02 00:00:00Z'"


def with_effective_times(commands: DataFrame) -> DataFrame:
    """Add `effective_at`, the running maximum of `issued_at`.

    Commands apply in `seq` order, so each takes effect only once it and all preceding commands have been issued.
    """
    timed_commands = with_running_max(
        commands, ["seq"], F.unix_micros("issued_at"), "effective_at"
    )
    return materialize(
        timed_commands.withColumn("effective_at", F.timestamp_micros("effective_at"))
    )


def to_validity_intervals(intervals: DataFrame, timed_commands: DataFrame) -> DataFrame:
    """Replace `from_seq` and `to_seq` with the timestamps `valid_from` and `valid_to`; open bounds stay null."""
    for seq_col, time_col in (("from_seq", "valid_from"), ("to_seq", "valid_to")):
        timestamps = timed_commands.select(
            F.col("seq").alias(seq_col), F.col("effective_at").alias(time_col)
        )
        # Open bounds would all share the null join key, so those rows bypass the join.
        intervals = (
            intervals.join(timestamps, seq_col)
            .unionByName(intervals.filter(F.isnull(seq_col)), allowMissingColumns=True)
            .drop(seq_col)
        )
    return intervals


@dataclass(frozen=True)
class CatalogHistory:
    """Change history of a catalog: an observation upserts a row, and a delete removes it until the next upsert.

    `changes` has one row per upsert and per delete by name; `wipes` has the timestamps of wildcard deletes,
    which clear the whole catalog.
    """

    name: str
    changes: DataFrame
    wipes: DataFrame

    @classmethod
    def of_nodes(
        cls, stored: DataFrame, points: DataFrame, timed_commands: DataFrame
    ) -> "CatalogHistory":
        """Build the node catalog history, with heartbeats as upserts."""
        return cls._build(
            "node",
            stored,
            to_node_rows(filter_heartbeats(points), "ingest_time", "point_id"),
            timed_commands,
        )

    @classmethod
    def of_instances(
        cls, stored: DataFrame, points: DataFrame, timed_commands: DataFrame
    ) -> "CatalogHistory":
        """Build the instance catalog history, with counter points as upserts."""
        return cls._build(
            "instance", stored, filter_identified_counters(points), timed_commands
        )

    @classmethod
    def _build(
        cls,
        entity: str,
        stored: DataFrame,
        upserts: DataFrame,
        timed_commands: DataFrame,
    ):
        name_col = NAME_COLUMNS[entity]
        row = F.struct(*stored.columns).alias("row")
        deletes = catalog_deletes(timed_commands, entity).selectExpr(
            f"target_name AS {name_col}", "effective_at AS at"
        )
        changes = (
            upserts.select(name_col, F.col("ingest_time").alias("at"), "point_id", row)
            .unionByName(
                stored.select(name_col, F.expr(_MIN_TIMESTAMP_SQL).alias("at"), row),
                allowMissingColumns=True,
            )
            .unionByName(
                deletes.filter(F.col(name_col) != WILDCARD), allowMissingColumns=True
            )
            .selectExpr(
                name_col,
                "at",
                "struct(at, row IS NULL AS deleted, point_id, row) AS event",
            )
        )
        return cls(name_col, changes, deletes.filter(F.col(name_col) == WILDCARD))

    def names(self) -> DataFrame:
        """Return every name that was ever in the catalog or targeted by a delete."""
        return self._last_changes.select(self.name)

    def final(self) -> DataFrame:
        """Return the catalog after applying all upserts and deletes."""
        last_wiped_at = self.wipes.agg(F.max("at")).scalar()
        return self._existing(
            self._last_changes.withColumn("wiped_at", last_wiped_at)
        ).select("event.row.*")

    def at_request_time(self, candidates: DataFrame, requests: DataFrame) -> DataFrame:
        """Look up the row for each (request_id, name) candidate as of its request time, dropping those with none."""
        request_times = requests.select(
            "request_id",
            F.col("requested_at").alias("at"),
            F.lit(WILDCARD).alias(self.name),
        )
        with_last_wipe = as_of_join(
            request_times,
            self.wipes.withColumn("event", F.col("at")),
            [self.name],
            "at",
        )
        request_bounds = with_last_wipe.selectExpr(
            "request_id", "at", "event AS wiped_at"
        )
        lookups = materialize(
            spread_join(candidates, request_bounds, ["request_id"], by=[self.name])
        )
        matched = self._existing(
            as_of_join(lookups, self._changes_seen_by(lookups), [self.name], "at")
        )
        return matched.select(
            "request_id",
            "event.row.*",
            *candidates.drop("request_id", self.name).columns,
        )

    def _changes_seen_by(self, lookups: DataFrame) -> DataFrame:
        """Return each requested name's changes within the time range of `lookups`, plus its latest earlier change."""
        bounds = lookups.agg(
            *[F.unix_micros(agg_func("at")) for agg_func in (F.min, F.max)]
        ).first()
        start, end = (
            F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
        )
        relevant_changes = prefiltered(self.changes, lookups, [self.name])
        initial_state = (
            relevant_changes.filter(F.col("at") < start)
            .groupBy(self.name)
            .agg(F.max("event").alias("event"))
        )
        return relevant_changes.filter(F.col("at").between(start, end)).unionByName(
            initial_state.select("*", "event.at")
        )

    @cached_property
    def _last_changes(self) -> DataFrame:
        return materialize(
            self.changes.groupBy(self.name).agg(F.max("event").alias("event"))
        )

    @staticmethod
    def _existing(df: DataFrame) -> DataFrame:
        return df.filter(
            "NOT event.deleted AND (wiped_at IS NULL OR event.at > wiped_at)"
        )


def build_mapping_history(mapping: DataFrame, points: DataFrame) -> DataFrame:
    """Append new pairs to the mapping with `first_seen`, which is null for stored pairs. Pairs are never removed."""
    observed_pairs = (
        filter_identified_counters(points)
        .groupBy(*PAIR_KEY)
        .agg(F.min("ingest_time").alias("first_seen"))
    )
    new_pairs = to_mapping_rows(
        observed_pairs.join(mapping, list(PAIR_KEY), "left_anti"), "first_seen"
    )
    return mapping.unionByName(new_pairs, allowMissingColumns=True)


def answer_mappings_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Answer mapping requests using only the pairs known at each request time."""
    responses = answer_mappings(requests, history, kept=["requested_at"])
    return responses.filter("first_seen IS NULL OR first_seen <= requested_at").drop(
        "first_seen", "requested_at"
    )


def answer_tree_lookups_as_of(
    requests: DataFrame, replay_result: ReplayResult, timed_commands: DataFrame
) -> DataFrame:
    """Answer tree lookups as of each request time, preserving instance order and duplicates."""
    intervals = materialize(
        replay_result.lifetimes().unionByName(
            replay_result.placements(), allowMissingColumns=True
        )
    )
    candidates = answer_tree_lookups(
        requests, intervals.select(*ENTRY_KEYS).distinct(), kept=["requested_at"]
    )
    placements = F.sort_array(
        F.collect_list(F.when(F.isnotnull("instance"), F.struct("place", "instance")))
    )
    instances = F.when(F.col("entity") == "module", placements["instance"])
    return (
        point_in_time_join(
            candidates,
            to_validity_intervals(intervals, timed_commands),
            ENTRY_KEYS,
            "requested_at",
        )
        .groupBy("request_id", *ENTRY_KEYS)
        .agg(instances.alias("instances"))
    )
