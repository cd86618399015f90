"""A Parquet table that supports streaming upserts by key."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perilbook.operators.joins import union_all
from perilbook.session import cached
from perilbook.sources.workspace import (
    join_path,
    path_exists,
    read_json,
    replacing,
    write_json_atomic,
)

_BATCH_FIELD = StructField("_batch", LongType())

# For each bucket, the id of the batch whose folder contains its rows, or None if it is empty.
Manifest = list[int | None]


@dataclass(frozen=True)
class KeyedTable:
    """A table hash-bucketed by key, where each batch rewrites the affected buckets in one merge.

    A single commit record stores the latest batch id and the manifests from before and after it. It
    is written last, and a replayed batch restarts from the earlier manifest, which makes updates
    exactly-once. Files referenced by neither manifest may be expired by storage retention rules.

    ``buckets`` applies to a new table only.
    """

    path: str
    keys: Sequence[str]
    schema: StructType
    buckets: int

    def last_batch(self, spark: SparkSession) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self._latest(spark)["batch"]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the table."""
        manifest = self._latest(spark)["after"]
        return self._stored(spark, manifest, range(len(manifest))).drop("_batch")

    def lookup(self, keys_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows matching ``keys_df`` before a batch, reading only their buckets."""
        manifest = self._before(keys_df.sparkSession, batch_id)
        existing_df = self._stored(
            keys_df.sparkSession, manifest, self._touched(keys_df, manifest)
        )
        join_condition = [
            existing_df[key].eqNullSafe(keys_df[key]) for key in self.keys
        ]
        return existing_df.join(keys_df, join_condition, "left_semi").drop("_batch")

    def upsert(
        self, updates_df: DataFrame, batch_id: int, keep: Column | None = None
    ) -> DataFrame:
        """Upsert one row per changed key and return those rows reloaded from storage.

        Where ``keep`` is false, the key is deleted instead.
        """
        manifest = self._before(updates_df.sparkSession, batch_id)
        return self._merge(
            updates_df, batch_id, manifest, F.lit(True) if keep is None else keep
        )

    def restate(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df`` as of a batch. A replay must also call ``restate``."""
        empty_manifest = [None for _ in self._before(df.sparkSession, batch_id)]
        self._merge(df, batch_id, empty_manifest, F.lit(True))

    def _merge(
        self, df: DataFrame, batch_id: int, old_manifest: Manifest, keep: Column
    ) -> DataFrame:
        spark = df.sparkSession
        df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            F.lit(batch_id).cast("long").alias("_batch"),
            keep.alias("_keep"),
        )
        latest_row = F.max_by(F.struct(*df.drop(*self.keys).columns), "_batch").alias(
            "_row"
        )
        with cached(df), replacing(spark, self._folder(batch_id)) as staging_path:
            affected_buckets = self._touched(df, old_manifest)
            existing_df = self._stored(
                spark, old_manifest, affected_buckets
            ).withColumn("_keep", F.lit(True))
            merged_df = union_all([existing_df, df]).groupBy(*self.keys).agg(latest_row)
            retained_df = (
                merged_df.select(*self.keys, "_row.*").where("_keep").drop("_keep")
            )
            bucketed_df = retained_df.withColumn(
                "bucket", self._bucket(old_manifest)
            ).hint("rebalance", "bucket")
            bucketed_df.write.partitionBy("bucket").parquet(staging_path)
        new_manifest = list(old_manifest)
        for bucket in affected_buckets:
            has_rows = path_exists(spark, self._folder(batch_id, f"bucket={bucket}"))
            new_manifest[bucket] = batch_id if has_rows else None
        write_json_atomic(
            spark,
            self._record,
            {"batch": batch_id, "before": old_manifest, "after": new_manifest},
        )
        return (
            self._stored(spark, new_manifest, affected_buckets)
            .where(F.col("_batch") == batch_id)
            .drop("_batch")
        )

    @property
    def _record(self) -> str:
        return join_path(self.path, "_latest.json")

    def _folder(self, batch_id: int, *parts: str) -> str:
        return join_path(self.path, f"{batch_id:012}", *parts)

    def _latest(self, spark: SparkSession) -> dict:
        return read_json(spark, self._record) or {
            "batch": -1,
            "after": [None] * self.buckets,
        }

    def _before(self, spark: SparkSession, batch_id: int) -> Manifest:
        last_commit = self._latest(spark)
        if batch_id - last_commit["batch"] not in (0, 1):
            direction = "ahead of" if last_commit["batch"] > batch_id else "behind"
            raise RuntimeError(
                f"{self.path} is {direction} its checkpoint; start in a new folder"
            )
        return last_commit["before" if batch_id == last_commit["batch"] else "after"]

    def _bucket(self, manifest: Manifest) -> Column:
        key_columns = [F.col(key).cast(self.schema[key].dataType) for key in self.keys]
        return F.pmod(F.xxhash64(*key_columns), F.lit(len(manifest)))

    def _touched(self, df: DataFrame, manifest: Manifest) -> list[int]:
        return [
            bucket
            for (bucket,) in df.select(self._bucket(manifest)).distinct().collect()
        ]

    def _stored(
        self, spark: SparkSession, manifest: Manifest, buckets: Iterable[int]
    ) -> DataFrame:
        non_empty_buckets = [
            bucket for bucket in buckets if manifest[bucket] is not None
        ]
        folders = [
            self._folder(manifest[bucket], f"bucket={bucket}")
            for bucket in non_empty_buckets
        ]
        df = spark.read.schema(StructType([*self.schema, _BATCH_FIELD])).parquet(
            *folders
        )
        return df if folders else df.where(F.lit(False))
