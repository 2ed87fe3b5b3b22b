"""Queries on the current state of the stored tree of projects, services and modules ("the view")."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.operators.joins import spread_join
from tallyfleet.operators.keyed import summed
from tallyfleet.operators.wildcards import (
    WILDCARD,
    alias_as_scopes,
    matches_names,
    scope_columns,
    explode_scopes,
)

# The levels of the tree. Each is both an entity type and the column that holds the name at that level.
PATH_COLUMNS = ("project", "service", "module")
ENTRY_KEYS = ("entity", *PATH_COLUMNS)


def entity_path_columns() -> dict[str, Column]:
    """Return the service and module columns, set to an empty string below the level of the row's entity."""
    entity = F.col("entity")
    return {
        "service": F.when(entity == "project", "").otherwise(F.col("service")),
        "module": F.when(entity == "module", F.col("module")).otherwise(""),
    }


def find_entries(
    entries: DataFrame,
    entity: str,
    project: str = WILDCARD,
    service: str = WILDCARD,
    module: str = WILDCARD,
) -> DataFrame:
    """Return the projects, services or modules matching a path in which any name may be the wildcard "all"."""
    if entity not in PATH_COLUMNS:
        raise ValueError(
            f"entity must be one of {', '.join(PATH_COLUMNS)}, not {entity!r}"
        )
    path = dict(
        zip(PATH_COLUMNS[: PATH_COLUMNS.index(entity) + 1], (project, service, module))
    )
    return entries.filter((F.col("entity") == entity) & matches_names(**path))


def modules(entries: DataFrame) -> DataFrame:
    """Return the module entries, whether or not their parents exist."""
    return entries.filter(F.col("entity") == "module")


def holdings(entries: DataFrame) -> DataFrame:
    """Explode each module into one row per distinct instance."""
    return modules(entries).select(
        *PATH_COLUMNS, F.explode(F.array_distinct("instances")).alias("instance")
    )


def expand_to_all_levels(df: DataFrame) -> DataFrame:
    """Replicate module-level rows at the service and project levels, with `entity` identifying the level."""
    return df.withColumn("entity", F.explode(F.lit(list(PATH_COLUMNS)))).withColumns(
        entity_path_columns()
    )


def find_orphans(entries: DataFrame) -> DataFrame:
    """Return the services and modules whose project or service is missing."""
    projects = find_entries(entries, "project").select(
        "project", F.lit(True).alias("has_project")
    )
    services = find_entries(entries, "service").select(
        "project", "service", F.lit(True).alias("has_service")
    )
    children = entries.filter(F.col("entity").isin("service", "module"))
    children = spread_join(
        children, projects, ["project"], by=["service", "module"], how="left"
    )
    return (
        spread_join(
            children, services, ["project", "service"], by=["module"], how="left"
        )
        .selectExpr(
            *ENTRY_KEYS,
            "has_project IS NULL AS project_missing",
            "entity = 'module' AND has_service IS NULL AS service_missing",
        )
        .filter("project_missing OR service_missing")
    )


def compute_delete_impact(commands: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the entries that each delete would remove, and the direct children it would orphan, if run in isolation.

    Counts are pre-aggregated per scope, so each delete is a single lookup regardless of how many entries it matches.
    """
    entry_counts = entries.selectExpr(
        *ENTRY_KEYS, "1 AS removed_count", "0 AS children_left"
    )
    child_counts = (
        entries.filter(F.col("entity").isin("service", "module"))
        .withColumn("entity", F.expr("if(entity = 'module', 'service', 'project')"))
        .withColumns(entity_path_columns())
        .selectExpr(*ENTRY_KEYS, "0 AS removed_count", "1 AS children_left")
    )
    impact_per_entry = summed(
        entry_counts.unionByName(child_counts), ENTRY_KEYS
    ).filter("removed_count > 0")
    join_keys = ["entity", *scope_columns(PATH_COLUMNS)]
    return (
        commands.filter((F.col("op") == "delete") & F.col("entity").isin(*PATH_COLUMNS))
        .withColumns(entity_path_columns())
        .select("seq", "entity", *alias_as_scopes(PATH_COLUMNS))
        .join(
            summed(
                explode_scopes(impact_per_entry, PATH_COLUMNS).drop(*PATH_COLUMNS),
                join_keys,
            ),
            join_keys,
            "left",
        )
        .select(
            "seq",
            "entity",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("removed_count", "children_left")
            ],
        )
    )
