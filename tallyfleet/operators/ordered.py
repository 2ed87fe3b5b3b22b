"""Order-dependent operators that never sort a whole key, or a whole table, in one task.

Each key's rows are partitioned into ordered slices, such as the hours of a time series. Each slice is
processed with a regular window, and only per-slice summaries are combined across the slices of a key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyfleet.functions.clock import MINUTE, bucket_start
from tallyfleet.functions.maps import nested_literal
from tallyfleet.sources.folders import materialize

SLICE_COLUMN = "slice_key"


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys`, ordered by `order` and evaluated per slice.

    Input rows need a `slice_key` column that is non-decreasing in that order. Key and slice columns must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add a column for each named expression with its last non-null value in the key's preceding rows."""
        return self._nearest(rows, values, F.asc, F.max_by)

    def following(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add a column for each named expression with its first non-null value in the key's following rows."""
        return self._nearest(rows, values, F.desc, F.min_by)

    def running_total(
        self, rows: DataFrame, weight_col: str, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of `weight_col` per key, including the current row."""
        totals_df = rows.withColumn(
            output_col,
            F.sum(weight_col).over(_cumulative_window(0, self._group, self.order)),
        )
        preceding_total = F.sum(F.sum(weight_col)).over(
            _cumulative_window(-1, self.keys, [SLICE_COLUMN])
        )
        offsets_df = rows.groupBy(*self._group).agg(
            F.zeroifnull(preceding_total).alias("slice_offset")
        )
        joined_df = totals_df.join(offsets_df, self._group)
        return joined_df.withColumn(
            output_col, F.col(output_col) + F.col("slice_offset")
        ).drop("slice_offset")

    def runs(
        self,
        rows: DataFrame,
        state: Column,
        starts_run: Callable[[Column, Column], Column],
        **partial_aggs: Column
    ) -> DataFrame:
        """Split each key's rows into consecutive runs (gaps and islands) and return one segment per run and slice.

        `starts_run(previous, current)` compares adjacent rows' `state` structs to detect a new run; `previous`
        is null for a key's first row. Each segment has the keys, `run_no` (the cumulative count of run starts),
        `next_state` (the state of the row after it) and the `partial_aggs`, which the caller merges per run.
        """
        current_state = F.col("state")
        previous_state = F.col("earlier_state")
        slice_window = Window.partitionBy(*self._group)
        is_run_start = previous_state.isNotNull() & starts_run(
            previous_state, current_state
        )
        segments_df = (
            rows.withColumn("state", state)
            .withColumn(
                "earlier_state",
                F.lag(current_state).over(slice_window.orderBy(*self.order)),
            )
            .withColumn(
                "run_no",
                F.count(F.when(is_run_start, 1)).over(
                    _cumulative_window(0, self._group, self.order)
                ),
            )
            .groupBy(*self._group, "run_no")
            .agg(
                F.min_by(current_state, F.struct(*self.order)).alias("first_state"),
                F.max_by(current_state, F.struct(*self.order)).alias("last_state"),
                *[agg_expr.alias(name) for name, agg_expr in partial_aggs.items()],
            )
            .withColumn(
                "next_state", F.lead("first_state").over(slice_window.orderBy("run_no"))
            )
        )
        return self._stitched(segments_df, starts_run).select(
            *self.keys, "run_no", "next_state", *partial_aggs
        )

    @property
    def _group(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    def _nearest(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        sort_fn: Callable,
        agg_fn: Callable,
    ) -> DataFrame:
        """Add the nearest non-null values, prepending a carry-over row to each slice with values from prior slices."""
        cross_slice_window = _cumulative_window(-1, self.keys, [sort_fn(SLICE_COLUMN)])
        boundary_values = {
            name: agg_fn(value, F.when(value.isNotNull(), F.struct(*self.order)))
            for name, value in values.items()
        }
        carryover_df = rows.groupBy(*self._group).agg(
            *[
                F.last(value, True).over(cross_slice_window).alias(name)
                for name, value in boundary_values.items()
            ]
        )
        slice_window = _cumulative_window(
            -1, self._group, [F.asc_nulls_first("is_own"), *map(sort_fn, self.order)]
        )
        return (
            rows.withColumns({**values, "is_own": F.lit(True)})
            .unionByName(carryover_df, allowMissingColumns=True)
            .withColumns(
                {name: F.last(name, True).over(slice_window) for name in values}
            )
            .filter("is_own")
            .drop("is_own")
        )

    def _stitched(
        self, segments_df: DataFrame, starts_run: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Renumber runs across slices. Only each slice's first and last segments enter the per-key window partition."""
        local_run_no = F.col("run_no")
        is_interior = (local_run_no > 0) & F.isnotnull("next_state")
        partition_cols = [*self.keys, "inner_slice"]
        segment_window = Window.partitionBy(*partition_cols).orderBy(
            SLICE_COLUMN, "run_no"
        )
        run_start_flag = starts_run(
            F.lag("last_state").over(segment_window), F.col("first_state")
        ).cast("bigint")
        return (
            segments_df.withColumn(
                "inner_slice", F.when(is_interior, F.col(SLICE_COLUMN))
            )
            .withColumn(
                "new_runs",
                F.when(local_run_no == 0, run_start_flag).otherwise(
                    local_run_no - F.lag(local_run_no).over(segment_window)
                ),
            )
            .withColumn(
                "runs_so_far",
                F.sum(F.zeroifnull("new_runs")).over(
                    _cumulative_window(0, partition_cols, [SLICE_COLUMN, "run_no"])
                ),
            )
            .withColumn(
                "next_state",
                F.coalesce("next_state", F.lead("first_state").over(segment_window)),
            )
            .withColumn(
                "run_no",
                local_run_no
                + F.first("runs_so_far").over(
                    _cumulative_window(0, self._group, ["run_no"])
                ),
            )
        )


def _cumulative_window(
    end_offset: int, keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )


def with_slice_key(rows: DataFrame, slice_key: Column) -> DataFrame:
    """Add the slice column and drop rows where it is null.

    A join on it would add this filter to only one branch of the plan; filtering up front lets all branches
    reuse one shuffle.
    """
    return rows.withColumn(SLICE_COLUMN, slice_key).filter(F.isnotnull(SLICE_COLUMN))


def slice_by_time(rows: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Slice rows into fixed time buckets, which requires no scan of the data."""
    return with_slice_key(rows, bucket_start(time_col, seconds))


def slice_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into slices of similar size, regardless of their distribution.

    The result is materialized to keep slice assignments stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` that are at or below `value`, using binary search."""
    boundary_array = nested_literal(list(boundaries), "ARRAY<BIGINT>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "ARRAY<INT>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundary_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def with_global_row_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `row_no`, a zero-based row number across the whole table, and `total_rows`."""
    sliced_df = slice_by_range(rows, order)
    offsets = [
        0,
        *accumulate(_collect_slice_aggregates(sliced_df, F.count("*"), empty=0)),
    ]
    local_row_no = (
        F.row_number().over(Window.partitionBy(SLICE_COLUMN).orderBy(*order)) - 1
    )
    return sliced_df.select(
        *rows.columns,
        (
            F.get(nested_literal(offsets, "ARRAY<BIGINT>"), SLICE_COLUMN) + local_row_no
        ).alias("row_no"),
        F.lit(offsets[-1]).cast("bigint").alias("total_rows"),
    )


def with_running_max(
    rows: DataFrame, order: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the running maximum of a bigint expression across the whole table, including the current row."""
    sliced_df = slice_by_range(rows, order)
    min_bigint = -(2**63)
    preceding_maxima = [
        min_bigint,
        *accumulate(
            _collect_slice_aggregates(sliced_df, F.max(value), empty=min_bigint), max
        ),
    ]
    local_max = F.max(value).over(_cumulative_window(0, [SLICE_COLUMN], order))
    return sliced_df.withColumn(
        output_col,
        F.greatest(
            local_max,
            F.get(nested_literal(preceding_maxima, "ARRAY<BIGINT>"), SLICE_COLUMN),
        ),
    ).drop(SLICE_COLUMN)


def _collect_slice_aggregates(
    sliced_df: DataFrame, agg_expr: Column, empty: int
) -> list[int]:
    """Collect one aggregate per range slice. The result size is bounded by the number of shuffle partitions."""
    values_by_slice = dict(sliced_df.groupBy(SLICE_COLUMN).agg(agg_expr).collect())
    return [
        values_by_slice.get(slice_key, empty)
        for slice_key in range(max(values_by_slice, default=-1) + 1)
    ]


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Add to each probe row the latest `event` for its key at or before its timestamp.

    `events` must contain the keys, `time_col` and `event`; timestamp ties are broken by the greatest `event`.
    Probes and events are unioned into one timeline, which avoids join fan-out.
    """
    timeline_df = probes.withColumn("is_probe", F.lit(True)).unionByName(
        events.select(
            *keys,
            time_col,
            F.col("event").alias("own_event"),
            F.lit(False).alias("is_probe"),
        ),
        allowMissingColumns=True,
    )
    window = SlicedWindow(keys, [time_col, "is_probe", "own_event"])
    filled_df = window.previous(
        slice_by_time(timeline_df, time_col, slice_seconds), event=F.col("own_event")
    )
    return filled_df.filter("is_probe").select(*probes.columns, "event")
