"""Job entry points. Each is a function of (spark, data_dir) that reads the input tables and returns its result.

Jobs that write tables take `out_dir`, which defaults to a new directory under spark.checkpoint.dir.
Jobs that look back from the current time take `now`. Each module has a companion `_sql` module that defines its
expected results in DuckDB SQL, written independently of the Spark code, for the tests to compare against.
"""

from datetime import UTC, datetime

# The default for `now`. It is fixed so that runs are reproducible; pass `now` for live data.
AS_OF = datetime(2025, 6, 30, 12, 7, 30, tzinfo=UTC)
