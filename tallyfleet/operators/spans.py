"""Range joins between timestamps and time intervals that avoid a per-key cross product."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfleet.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to_multiple,
)
from tallyfleet.functions.text import all_of, any_of
from tallyfleet.operators.joins import (
    prefiltered,
    shuffle_join,
    with_bloom_filter_match,
)
from tallyfleet.operators.points import merged_totals, point_totals, ingested_between
from tallyfleet.operators.wildcards import WILDCARD, scope_columns, explode_scopes
from tallyfleet.sources.folders import materialize

_CELLS_PER_BLOCK = 1440
_NEARBY_MICROS = 100 * DAY * MICROS_PER_SECOND

# Intervals are binned by length: under 2**24 microseconds (17 seconds), under 2**30 (18 minutes), and so on.
_LENGTH_BITS = (24, 30, 36, 42, 48)
_UNBOUNDED = 0


def aggregate_spans(
    points: DataFrame,
    spans: DataFrame,
    scope: Sequence[str],
    series: Sequence[str],
    coarse_seconds: int = MINUTE,
    fine_seconds: int = 1,
    wild: Sequence[str] = (),
    prune_by: Sequence[str] = (),
) -> DataFrame:
    """Compute `point_totals` per span, series and bucket over the points in each span's scope and time range.

    A span has the `scope` columns, the bounds `first_us` (inclusive) and `end_us` (exclusive) in microseconds
    of ingest_time, a `bucket_seconds` that is a multiple of `coarse_seconds`, and identifier columns.
    Spans with the same identifiers are aggregated together. Each span is computed from pre-aggregated coarse
    cells, fine cells near its bounds, and individual timestamps only at the bounds themselves, so overlapping
    spans on a hot scope do not each rescan its points.

    For each `wild` column, a span has a scope column that holds a name or "all". For each value of the `prune_by`
    columns, only the overall time range of its spans is read; these columns must have low cardinality.
    """
    span_keys = [
        name
        for name in spans.columns
        if name not in ("first_us", "end_us", "bucket_seconds")
    ]
    spans = materialize(spans.filter("first_us < end_us"))
    bound_aggs = [
        agg_fn(name) for name in ("first_us", "end_us") for agg_fn in (F.min, F.max)
    ]
    range_filters = [F.lit(False)]
    latest_starts = []
    earliest_ends = []
    for *values, start, latest_start, earliest_end, end in (
        spans.groupBy(*prune_by).agg(*bound_aggs).dropna().collect()
    ):
        key_filters = [F.col(name) == value for name, value in zip(prune_by, values)]
        range_filters.append(
            all_of(*key_filters, ingested_between(points, start, end - 1))
        )
        latest_starts.append(latest_start)
        earliest_ends.append(earliest_end)
    coarse_us = coarse_seconds * MICROS_PER_SECOND
    fine_us = fine_seconds * MICROS_PER_SECOND
    grid = _TimeGrid(
        coarse_us, fine_us, min(earliest_ends, default=0), max(latest_starts, default=0)
    )
    cells = grid.cells(
        points.filter(any_of(*range_filters)), spans, scope, wild, series
    )
    return (
        shuffle_join(
            cells, grid.blocks(spans), [*scope, *scope_columns(wild), "grain", "block"]
        )
        .filter(grid.is_piece_of_span())
        .groupBy(
            *span_keys,
            *series,
            bucket_start(F.timestamp_micros("cell"), F.col("bucket_seconds")).alias(
                "bucket_start"
            )
        )
        .agg(*merged_totals())
    )


@dataclass(frozen=True)
class _TimeGrid:
    """Time cells at three grains, grouped into blocks that serve as the join key to spans. Values are in microseconds.

    A timestamp's block is its fine cell, and a fine cell's block is its coarse cell. Coarse cells are grouped into long
    blocks, and those far from any span's bounds share one, so even an unbounded span has few blocks.
    """

    coarse: int
    fine: int
    earliest_end: int
    latest_start: int

    def cells(
        self,
        points: DataFrame,
        spans: DataFrame,
        scope: Sequence[str],
        wild: Sequence[str],
        series: Sequence[str],
    ) -> DataFrame:
        """Pre-aggregate the coarse cells that spans may cover, plus finer cells where a span may start or end.

        Both conditions are checked with Bloom filters, so no point is shuffled before it is aggregated.
        """
        keys = [*scope, *scope_columns(wild)]
        grain = F.col("grain")
        cell = F.col("cell")
        boundary_cells = spans.select(
            *keys,
            F.explode(
                F.array(
                    [floor_to_multiple(bound, self.coarse) for bound in _span_bounds()]
                )
            )
        )
        scope_combinations = product(*[(name, F.lit(WILDCARD)) for name in wild])
        df = points.withColumn(
            "coarse_cell", floor_to_multiple(F.unix_micros("ingest_time"), self.coarse)
        )
        df = with_bloom_filter_match(
            df,
            boundary_cells,
            *[[*scope, *cols, "coarse_cell"] for cols in scope_combinations]
        )
        df = df.withColumn(
            "at", F.when(F.col("maybe_wanted"), F.unix_micros("ingest_time"))
        )
        agg_exprs = point_totals()
        if wild:
            pre_aggregated = df.groupBy(
                *dict.fromkeys([*scope, *wild, *series]), "coarse_cell", "at"
            ).agg(*agg_exprs)
            df = explode_scopes(pre_aggregated, wild)
            agg_exprs = merged_totals()

        span_blocks = spans.select(
            *keys, F.explode(self._long_blocks()).alias("long_block")
        )
        grains = F.when(F.isnull("at"), F.lit([self.coarse])).otherwise(
            F.lit([self.coarse, self.fine, 1])
        )
        block = F.when(grain == self.coarse, self._long_block(cell)).otherwise(
            floor_to_multiple(cell, self._next_grain())
        )
        return (
            prefiltered(
                df.withColumn("long_block", self._long_block(F.col("coarse_cell"))),
                span_blocks,
                span_blocks.columns,
            )
            .withColumn("grain", F.explode(grains.cast("ARRAY<BIGINT>")))
            .groupBy(
                *keys,
                *series,
                "grain",
                floor_to_multiple(F.coalesce("at", "coarse_cell"), grain).alias("cell")
            )
            .agg(*agg_exprs)
            .withColumn("block", block)
        )

    def blocks(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per `grain` and `block` that may contain one of its cells."""

        def block_struct(grain: int, block: Column) -> Column:
            return F.struct(
                F.lit(grain).cast("bigint").alias("grain"), block.alias("block")
            )

        coarse_blocks = F.transform(
            self._long_blocks(), lambda block: block_struct(self.coarse, block)
        )
        boundary_blocks = [
            block_struct(grain, floor_to_multiple(bound, next_grain))
            for grain, next_grain in ((self.fine, self.coarse), (1, self.fine))
            for bound in _span_bounds()
        ]
        return spans.select(
            "*",
            F.inline(
                F.concat(coarse_blocks, F.array_distinct(F.array(boundary_blocks)))
            ),
        )

    def is_piece_of_span(self) -> Column:
        """Return a predicate that selects the largest cells fully contained in the span."""

        def is_within_span(start_col: str, length: Column) -> Column:
            return (F.col(start_col) >= F.col("first_us")) & (
                F.col(start_col) + length <= F.col("end_us")
            )

        grain = F.col("grain")
        return is_within_span("cell", grain) & (
            (grain == self.coarse) | ~is_within_span("block", self._next_grain())
        )

    def _next_grain(self) -> Column:
        return F.when(F.col("grain") == self.fine, self.coarse).otherwise(self.fine)

    def _long_blocks(self) -> Column:
        return F.sequence(
            *map(self._long_block, _span_bounds()),
            F.lit(self.coarse * _CELLS_PER_BLOCK)
        )

    def _long_block(self, micros: Column) -> Column:
        low = F.lit(self.earliest_end - _NEARBY_MICROS)
        high = F.lit(self.latest_start + _NEARBY_MICROS)
        return floor_to_multiple(
            F.least(F.greatest(micros, low), high), self.coarse * _CELLS_PER_BLOCK
        )


def _span_bounds() -> tuple[Column, Column]:
    """Return a span's first and last microsecond, both inclusive."""
    return F.col("first_us"), F.col("end_us") - 1


def point_in_time_join(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each event to the intervals that have the same key and contain its `time_col` timestamp.

    An interval runs from `valid_from` (inclusive) to `valid_to` (exclusive); null means unbounded.
    It is binned into at most two blocks of about its own length, and each event probes one block per length class.
    """
    start = F.unix_micros("valid_from")
    end = F.unix_micros("valid_to")
    event_time = F.unix_micros(time_col)
    bits = F.col("bits")

    def get_block_id(micros: Column) -> Column:
        return F.when(bits == _UNBOUNDED, 0).otherwise(
            F.call_function("shiftright", micros, bits)
        )

    length_class = F.coalesce(
        *[F.when(end - start < 2**num_bits, num_bits) for num_bits in _LENGTH_BITS],
        F.lit(_UNBOUNDED)
    )
    binned_intervals = intervals.withColumn("bits", length_class).withColumn(
        "block",
        F.explode(F.array_distinct(F.array(get_block_id(start), get_block_id(end)))),
    )
    binned_events = events.withColumn(
        "bits", F.explode(F.lit([_UNBOUNDED, *_LENGTH_BITS]))
    ).withColumn("block", get_block_id(event_time))
    return (
        shuffle_join(binned_events, binned_intervals, [*keys, "bits", "block"])
        .filter(
            (start.isNull() | (start <= event_time))
            & (end.isNull() | (event_time < end))
        )
        .drop("bits", "block", "valid_from", "valid_to")
    )
