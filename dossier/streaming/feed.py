"""Read the change feed as a stream and run micro-batch jobs.

These jobs keep their state in the tables they publish, not in Spark's state store, and use no watermark, so
late-arriving changes are never dropped. Each handler identifies already processed input by ``seq`` or file name,
so replaying a micro-batch after a restart is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dossier import schema
from dossier.operators.changes import MIN_SEQ, first_seq
from dossier.operators.skew import rebalance_scan
from dossier.session import overridden
from dossier.sources.folders import Folder
from dossier.sources.inputs import parse_catalog_name

# Spark's file source ignores files older than maxFileAge, which defaults to one week.
_MAX_FILE_AGE = "36500d"

# A handler receives a micro-batch and a lower bound on its ``seq`` values, which limits the deduplication scan.
BatchHandler = Callable[[DataFrame, Column], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limits and trigger mode.

    ``max_files``, if set, limits a batch instead of ``max_bytes``. With an ``interval`` such as "1 minute", the job
    polls for new input until stopped. Without one, it processes the available input and returns.
    """

    max_bytes: int = 64 * 1024**3
    max_files: int | None = None
    interval: str | None = None

    def source_options(self) -> dict[str, int | str]:
        """Return the file stream source options for this configuration."""
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )
        return {**rate_limit, "maxFileAge": _MAX_FILE_AGE}


def read_feed(
    spark: SparkSession, feed: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream changes from a catalog table, a Parquet folder or a single file, which is passed to Spark as a glob."""
    reader = spark.readStream.options(**trigger_config.source_options())
    if table_name := parse_catalog_name(feed):
        return reader.table(table_name).to(StructType.fromDDL(schema.CHANGES_SCHEMA))
    folder = Folder(spark, feed)
    parent, _, name = folder.location().rpartition("/")
    return reader.schema(schema.CHANGES_SCHEMA).parquet(
        f"{parent}/{{{name}}}" if folder.is_file() else folder.location()
    )


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_config: TriggerConfig,
) -> None:
    """Call ``handler`` with each micro-batch and its batch ID, resuming from ``checkpoint``.

    File listing parallelism is capped because Spark would otherwise launch one task per file just to get its size.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(handler).trigger(**trigger)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with overridden(spark, listing_conf):
        query = writer.option("checkpointLocation", checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def consume_feed(
    spark: SparkSession,
    feed: str,
    output: str,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> None:
    """Consume the change feed, storing the checkpoint under the job's ``output`` location."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(rebalance_scan(batch), first_seq(batch) if batch_id else lit(MIN_SEQ))

    run_stream(
        read_feed(spark, feed, trigger_config),
        process_batch,
        f"{output}/_checkpoints/feed",
        trigger_config,
    )
