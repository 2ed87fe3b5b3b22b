"""Filters and equi-joins for lookups in which the wildcard "all" matches any name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.text import all_of
from tallyfleet.operators.joins import get_salt_count, shuffle_join
from tallyfleet.session import get_shuffle_partitions

WILDCARD = "all"


def require_parameters(**parameters: str | None) -> None:
    """Raise ValueError if any lookup parameter is None or empty."""
    missing = [name for name, value in parameters.items() if not value]
    if missing:
        raise ValueError(f"missing parameter: {', '.join(missing)}")


def matches_names(**filters: str) -> Column:
    """Return a predicate that each given column equals its value, skipping values of "all"."""
    require_parameters(**filters)
    return all_of(
        *[
            F.col(column) == value
            for column, value in filters.items()
            if value != WILDCARD
        ]
    )


def scope_columns(name_cols: Sequence[str]) -> list[str]:
    """Return the scope column name for each name column. A scope column holds a name or "all"."""
    return [f"{name}_scope" for name in name_cols]


def alias_as_scopes(name_cols: Sequence[str]) -> list[Column]:
    """Alias a query's name columns as scope columns."""
    return [
        F.col(name).alias(scope)
        for name, scope in zip(name_cols, scope_columns(name_cols))
    ]


def explode_scopes(df: DataFrame, name_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one row per matching scope, with each name either unchanged or replaced by "all"."""
    for name, scope in zip(name_cols, scope_columns(name_cols)):
        scope_values = F.array(F.nullif(name, F.lit(WILDCARD)), F.lit(WILDCARD))
        df = df.withColumn(scope, F.explode(scope_values)).filter(F.isnotnull(scope))
    return df


def wildcard_join(
    queries: DataFrame,
    entries: DataFrame,
    name_cols: Sequence[str],
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each query to the entries that match its scope columns and the join keys in `on`.

    A wildcard can match a whole table, so its entries are salted to avoid skew and the query is replicated per salt.
    """
    scopes = [F.col(scope) for scope in scope_columns(name_cols)]
    num_salts = (
        F.when(~F.array_contains(F.array(*scopes), WILDCARD), 1)
        .when(
            all_of(*[scope.isin(WILDCARD, "") for scope in scopes]),
            get_shuffle_partitions(entries),
        )
        .otherwise(get_salt_count(entries))
    )
    salted_entries = explode_scopes(entries, name_cols).withColumn(
        "lane", F.pmod(F.hash(*name_cols), num_salts)
    )
    replicated_queries = queries.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return shuffle_join(
        replicated_queries, salted_entries, [*on, *scope_columns(name_cols), "lane"]
    ).drop("lane", *scope_columns(name_cols))
