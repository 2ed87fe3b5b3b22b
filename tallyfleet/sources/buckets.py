"""Keyed tables that use Spark bucketing to avoid shuffling the stored side of a lookup, join or merge."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfleet.sources.folders import read_text, write_text_if_absent
from tallyfleet.sources.tables import Commit, KeyedTable

# Captures the bucket ID that Spark encodes in a file name.
_BUCKET_ID_PATTERN = r"_(\d+)\.c\d+\."


@dataclass(kw_only=True)
class BucketedTable(KeyedTable):
    """A keyed table that is bucketed and sorted by `keys` on every write.

    The bucket count is the shuffle partition count of the session that first wrote the table. Spark reads bucketing
    metadata only from its catalog, so each reading session registers an external table with one partition per commit.
    This enables bucket pruning for filters on a single-column key.
    """

    keys: Sequence[str]

    @cached_property
    def n_buckets(self) -> int:
        """The number of buckets."""
        write_text_if_absent(
            self.spark,
            f"{self.path}/_buckets",
            self.spark.conf.get("spark.sql.shuffle.partitions"),
        )
        return int(read_text(self.spark, f"{self.path}/_buckets"))

    def missing(self, df: DataFrame, before_batch_id: int | None = None) -> DataFrame:
        """Return rows whose key is not stored, optionally before a given batch. Scans only the matching buckets."""
        if not (commits := self.commits(before_batch_id)):
            return df
        (bucket_ids,) = df.agg(
            F.collect_set(F.pmod(F.hash(*self.keys), F.lit(self.n_buckets)))
        ).first()
        bucket_filter = (
            F.regexp_extract("_metadata.file_name", _BUCKET_ID_PATTERN, 1)
            .cast("int")
            .isin(bucket_ids)
        )
        stored_keys = self._declared(commits).filter(bucket_filter).select(*self.keys)
        return df.repartition(self.n_buckets, *self.keys).join(
            stored_keys.hint("merge"), list(self.keys), "left_anti"
        )

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> Commit:
        commit = self._new_commit(first_batch_id, last_batch_id)
        name = f"tallyfleet_{uuid.uuid4().hex}"
        repartitioned_df = df.to(self._columns).repartition(self.n_buckets, *self.keys)
        writer = (
            repartitioned_df.write.bucketBy(self.n_buckets, *self.keys)
            .sortBy(*self.keys)
            .format("parquet")
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).saveAsTable(name, path=commit.path)
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        self.spark.sql(f"DROP TABLE {name}")
        return commit

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return (
            self._declared(commits).select(self._columns.names)
            if commits
            else super()._scan(commits)
        )

    def _declared(self, commits: Sequence[Commit]) -> DataFrame:
        partition_values = [commit.path.rpartition("=")[2] for commit in commits]
        partition_specs = " ".join(
            f"PARTITION ({self._label} = '{value}')" for value in partition_values
        )
        self.spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partition_specs}")
        return self.spark.table(self._name).filter(
            F.col(self._label).isin(partition_values)
        )

    @cached_property
    def _name(self) -> str:
        table_ddl = f"""
            ({self._columns.toDDL()}, {self._label} STRING) USING parquet PARTITIONED BY ({self._label})
            CLUSTERED BY ({", ".join(self.keys)}) INTO {self.n_buckets} BUCKETS
        """
        name = f"tallyfleet_{hashlib.sha256((self.path + table_ddl).encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION :path",
            {"path": self.path},
        )
        return name
