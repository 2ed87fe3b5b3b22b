"""A materialized rollup that scheduled runs refresh incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfleet.operators.maintenance import merge_rollups, rollup
from tallyfleet.sources.folders import materialize, scratch_scope
from tallyfleet.sources.tables import KeyedTable

_SCHEMA = """
    measurement STRING, node_ip STRING, instance STRING, bucket_start TIMESTAMP,
    point_count BIGINT, sum_value DOUBLE, max_value DOUBLE, first_written TIMESTAMP, last_written TIMESTAMP,
    word BIGINT, bits BIGINT, part STRING
"""
_WORD = "shiftright(point_id, 6)"
_BIT = "shiftleft(1L, int(point_id & 63))"


class StoredRollup:
    """Five-minute aggregates by sample_time that count each point exactly once, regardless of timestamps or lateness.

    Processed write log offsets are tracked in a bitmap with one bit per point_id, packed into 64-bit words. Each load
    commits its bitmap together with its aggregates, so loads are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, _SCHEMA, ["part"], ["word"], merge=self._merge
        )

    def read(self) -> DataFrame:
        """Return the aggregates merged across all loads."""
        return self._totals(self.table.unmerged())

    def refresh(self, points_df: DataFrame) -> None:
        """Add unprocessed points to the rollup. Accepts any superset of them, such as the latest date partitions."""
        with scratch_scope(points_df.sparkSession):
            input_bitmap_df = materialize(
                points_df.groupBy(F.expr(_WORD).alias("word")).agg(
                    F.expr(f"bit_or({_BIT}) AS offered")
                )
            )
            min_word, max_word = input_bitmap_df.agg(
                F.min("word"), F.max("word")
            ).first()
            stored_bitmap_df = self._words(
                self.table.unmerged().filter(F.col("word").between(min_word, max_word))
            )
            new_bitmap_df = input_bitmap_df.join(
                stored_bitmap_df, "word", "left"
            ).selectExpr("*", "offered & ~coalesce(bits, 0) AS new_bits")
            new_bitmap_df = materialize(new_bitmap_df.filter("new_bits != 0"))
            min_word, max_word = new_bitmap_df.agg(F.min("word"), F.max("word")).first()
            if min_word is None:
                return
            # When loads arrive in log order, at most one bitmap word in this range already has bits set.
            overlapping_bitmap_df = materialize(
                stored_bitmap_df.filter(F.col("word").between(min_word, max_word))
            )
            candidates_df = points_df.filter(
                F.col("point_id").between(64 * min_word, 64 * max_word + 63)
            )
            new_points_df = candidates_df.join(
                overlapping_bitmap_df,
                F.expr(f"{_WORD} = word AND {_BIT} & bits != 0"),
                "left_anti",
            )
            updates_df = self._together(
                rollup(new_points_df),
                new_bitmap_df.selectExpr("word", "new_bits AS bits"),
            )
            self.table.upsert(updates_df, batch_id=self.table.last_batch() + 1)

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return cls._together(cls._totals(df), cls._words(df))

    @staticmethod
    def _totals(df: DataFrame) -> DataFrame:
        return merge_rollups(df.filter("part = 'totals'"))

    @staticmethod
    def _words(df: DataFrame) -> DataFrame:
        return (
            df.filter("part = 'reach'")
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )

    @staticmethod
    def _together(totals_df: DataFrame, bitmap_df: DataFrame) -> DataFrame:
        tagged_bitmap_df = bitmap_df.withColumn("part", F.lit("reach"))
        return totals_df.withColumn("part", F.lit("totals")).unionByName(
            tagged_bitmap_df, allowMissingColumns=True
        )
