"""Streaming job that applies admin commands to the tree."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfleet.functions.text import all_of
from tallyfleet.operators.joins import with_bloom_filter_match
from tallyfleet.operators.replay import replay_commands
from tallyfleet.operators.tree import (
    ENTRY_KEYS,
    PATH_COLUMNS,
    holdings,
    entity_path_columns,
)
from tallyfleet.operators.wildcards import WILDCARD
from tallyfleet.session import run_concurrently
from tallyfleet.sources.lookups import build_pushdown_filter
from tallyfleet.sources.schemas import TABLE_SCHEMAS
from tallyfleet.sources.stores import synced_tree
from tallyfleet.sources.tables import SEED_BATCH_ID, KeyedTable, RetractableTable
from tallyfleet.streaming.job import StreamJob


class TreeSync(StreamJob):
    """Incrementally maintain the tree, seeded from `initial_entries`, and the table of rejected commands.

    An in-order batch is applied to the entries it references and their parents, and a small one reads little else.
    An out-of-order batch can change the outcome of commands already applied, so all commands of the affected
    projects are replayed from the start.
    """

    def __init__(self, spark: SparkSession, out_dir: str, initial_entries: DataFrame):
        super().__init__(spark, out_dir)
        self.log = KeyedTable(
            spark,
            f"{out_dir}/commands",
            TABLE_SCHEMAS["admin_commands"],
            sort_by=["seq"],
        )
        self.tree = synced_tree(spark, f"{out_dir}/view_entries")
        self.rejected = RetractableTable(
            spark,
            f"{out_dir}/rejected_commands",
            f"seq BIGINT, op STRING, {TABLE_SCHEMAS['view_entries']}, reason STRING",
            keys=["seq"],
        )
        self.tree.revise(initial_entries, SEED_BATCH_ID)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        commands = self.log.upsert(
            batch.filter(F.col("entity").isin(*PATH_COLUMNS)), batch_id
        )
        prior_commands = self.log.read(batch_id)
        is_global_delete = (F.col("op") == "delete").eqNullSafe(True) & F.col(
            "project"
        ).eqNullSafe(WILDCARD)
        first_seq, has_global_delete = commands.agg(
            F.min("seq"), F.bool_or(is_global_delete)
        ).first()
        # File statistics answer this check, so an in-order batch scans no rows of the log.
        is_out_of_order = not prior_commands.filter(F.col("seq") > first_seq).isEmpty()

        def filter_affected(df: DataFrame) -> DataFrame:
            return (
                df
                if has_global_delete
                else df.join(
                    commands.select("project").distinct(), "project", "left_semi"
                )
            )

        current_entries = self.tree.read(
            batch_id,
            only=(
                filter_affected
                if is_out_of_order
                else build_relevant_entries_filter(commands)
            ),
        )
        if is_out_of_order:
            history = filter_affected(
                prior_commands.filter(~is_global_delete)
            ).unionByName(prior_commands.filter(is_global_delete))
            replayed = replay_commands(
                self.tree.read(SEED_BATCH_ID + 1, only=filter_affected),
                history.unionByName(commands),
            )
            stale_rejections = self.rejected.read(
                batch_id, only=lambda df: df.join(history, "seq", "left_semi")
            )
        else:
            replayed, stale_rejections = (
                replay_commands(current_entries, commands),
                None,
            )
        run_concurrently(
            self.spark,
            lambda: self.tree.revise(
                replayed.final_entries(), batch_id, replaced=current_entries
            ),
            lambda: self.rejected.revise(
                replayed.rejected(), batch_id, replaced=stale_rejections
            ),
        )

    def result(self) -> DataFrame:
        return holdings(self.tree.read())


def build_relevant_entries_filter(
    commands: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter for the entries that the commands can change or need as a parent. It has rare false positives."""
    entity_and_parent = F.array(
        "entity", F.when(F.col("entity") == "module", "service").otherwise("project")
    )
    referenced_keys = (
        commands.withColumn("entity", F.explode(entity_and_parent))
        .withColumns(entity_path_columns())
        .select(*ENTRY_KEYS)
    )

    def matches_key(key: Row) -> Column:
        return all_of(
            *[
                F.col(name) == value
                for name, value in zip(ENTRY_KEYS, key)
                if value != WILDCARD
            ]
        )

    def filter_entries(entries: DataFrame) -> DataFrame:
        key_variants = [
            ("entity", *path)
            for path in product(*[(name, F.lit(WILDCARD)) for name in PATH_COLUMNS])
        ]
        pruned = entries.filter(build_pushdown_filter(referenced_keys, matches_key))
        return (
            with_bloom_filter_match(pruned, referenced_keys, *key_variants)
            .filter("maybe_wanted")
            .drop("maybe_wanted")
        )

    return filter_entries
