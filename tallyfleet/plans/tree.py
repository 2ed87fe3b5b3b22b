"""Jobs that maintain and inspect the tree of projects, services and modules."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyfleet.operators import tree
from tallyfleet.operators.replay import ReplayResult, replay_commands
from tallyfleet.session import run_concurrently
from tallyfleet.sources.folders import new_shared_path
from tallyfleet.sources.inputs import (
    DEFAULT_INTAKE,
    Intake,
    read_stream,
    read_table,
    read_tables,
)
from tallyfleet.sources.tables import save
from tallyfleet.streaming.tree import TreeSync


def apply_view_commands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all commands and return the final tree. Write its projects, services, modules and rejected commands."""
    return save_tree(
        _replay_commands(spark, data_dir), out_dir or new_shared_path(spark, "tree")
    )


def view_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command's outcome: ok, or the rejection reason given the tree state at that point."""
    return _replay_commands(spark, data_dir).outcomes().select("seq", "outcome")


def module_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the commands to reconstruct when each instance was added to and removed from each module."""
    return _replay_commands(spark, data_dir).memberships()


def stream_view_commands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = DEFAULT_INTAKE,
) -> DataFrame:
    """Update the tree from a stream of possibly out-of-order commands and return each module's instances."""
    job = TreeSync(
        spark,
        out_dir or new_shared_path(spark, "tree-sync"),
        read_table(spark, data_dir, "view_entries"),
    )
    return job.run(read_stream(spark, data_dir, "admin_commands", intake), intake)


def view_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each delete against the stored tree, counting the entries it would remove and children it would orphan."""
    return tree.compute_delete_impact(
        *read_tables(spark, data_dir, "admin_commands", "view_entries")
    )


def orphan_view_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the services and modules orphaned because deletes do not cascade."""
    return tree.find_orphans(read_table(spark, data_dir, "view_entries"))


def save_tree(replay_result: ReplayResult, out_dir: str) -> DataFrame:
    """Write the projects, services, modules and rejected_commands tables; read back and union the first three."""
    entries = replay_result.final_entries()
    *level_dfs, _ = run_concurrently(
        entries.sparkSession,
        *[
            partial(save, tree.find_entries(entries, entity), f"{out_dir}/{entity}s")
            for entity in tree.PATH_COLUMNS
        ],
        partial(save, replay_result.rejected(), f"{out_dir}/rejected_commands"),
    )
    return reduce(DataFrame.unionByName, level_dfs)


def _replay_commands(spark: SparkSession, data_dir: str) -> ReplayResult:
    return replay_commands(
        *read_tables(spark, data_dir, "view_entries", "admin_commands")
    )
