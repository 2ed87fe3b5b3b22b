"""Predicates and string helpers for names, include lists and regular expressions found in the input data."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(*conditions: Column) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions) if conditions else F.lit(True)


def any_of(*conditions: Column) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def present(*col_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return all_of(*[F.isnotnull(name) for name in col_names])


def all_non_empty(*col_names: str) -> Column:
    """Return whether all the given columns are non-null and non-empty. Never null, so it is safe to negate."""
    return all_of(*[F.isnotnull(name) & (F.col(name) != "") for name in col_names])


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def include_entries(setting: Column) -> Column:
    """Split an include setting on ";" without trimming whitespace or dropping empty entries."""
    return F.split(setting, ";", -1)


def valid_regex_or_null(pattern: Column) -> Column:
    """Return a pattern that is safe to pass to `regexp_like`, or null if it does not compile.

    Spark fails the whole job on an invalid pattern, so patterns from the input data are validated here
    first. As in most other regex engines, only a line feed counts as a line terminator for `.` and `$`.
    """
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"),
        F.lit("compile"),
        F.concat(F.lit("(?d)"), pattern),
    )
