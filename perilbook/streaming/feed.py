"""Read an extract as a file stream and run streaming queries over it."""

from dataclasses import dataclass
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from perilbook.session import default_settings
from perilbook.sources import Book, load_sources
from perilbook.sources.book import validate_landing_schema
from perilbook.sources.schemas import get_struct_type
from perilbook.sources.workspace import join_path

# Entries can arrive arbitrarily late, so state cannot be expired with a watermark. RocksDB keeps
# that state on disk instead of on the heap, and checkpoints only the changes from each batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FeedConfig:
    """Source location and ingestion settings for a file stream.

    Attributes:
        path: the landing folder; defaults to the table's path in the book's folder.
        files_per_batch: the maximum files per micro-batch; defaults to all available files.
        poll_interval: run continuously with this trigger interval, such as '5 minutes'. By default
            a job stops once it has processed all available files.
        table_buckets: the bucket count for a new keyed table. A batch reads and rewrites only the
            affected buckets, so use many buckets for a large table with small batches.
    """

    path: str | PathLike | None = None
    files_per_batch: int | None = None
    poll_interval: str | None = None
    table_buckets: int = 8

    def read(self, spark: SparkSession, book: Book, table: str) -> DataFrame:
        """Return the table as a streaming DataFrame with its declared schema."""
        path = fspath(self.path or load_sources(spark, book).paths.get(table, ""))
        if not path:
            raise ValueError(
                f"the book does not say where {table} arrives: give the Feed a path"
            )
        validate_landing_schema(spark, path, table)
        # By default Spark would skip a late file that is a week older than the newest one.
        reader = spark.readStream.schema(get_struct_type(table)).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file stream rejects a path to a single file, but accepts a glob that matches one.
        parent, separator, name = path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def run(
        self, spark: SparkSession, folder: str, **writers: DataStreamWriter
    ) -> None:
        """Run the named queries concurrently until they terminate. Stop all if one fails."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        queries = []
        try:
            with default_settings(spark, STATE_STORE_SETTINGS):
                for name, writer in writers.items():
                    checkpoint = join_path(folder, "_checkpoints", name)
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()


DEFAULT_FEED = FeedConfig()
