"""Streaming monitors over the change log and the status log.

Both are streaming aggregations whose result is small (one row per day and
kind, or per day): Spark's state store keeps the running aggregates, the
checkpoint makes a restart neither lose nor double count input, and each
micro-batch replaces the published result with the complete current one, so
late rows update the days they belong to.  Batches are cut by size
(``file_stream``), unless the caller sets a number of files.  The state is as
small as the result, so it stays in few partitions however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeledger.functions.timeparts import offset_date, utc_midnight_micros
from lakeledger.sources import storage
from lakeledger.streaming.changes import consume_available, file_stream

CURRENT = "CURRENT"
STATE_PARTITIONS = 16


def change_monitor(changes: DataFrame) -> DataFrame:
    """Rows per arrival day and kind, rows that changed before their arrival day, latest change time."""
    late = F.unix_micros("etldate") < utc_midnight_micros(F.col("year"), F.col("month"), F.col("day"))
    return (changes.groupBy("year", "month", "day", "kind")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max("etldate").alias("max_etldate")))


def disbursements_per_day(status_log: DataFrame, offset_hours: int = 7) -> DataFrame:
    """'CURRENT' status rows per local day (rows without a time are skipped)."""
    return (status_log.where((F.col("new_status") == CURRENT) & F.col("create_time").isNotNull())
            .groupBy(offset_date("create_time", offset_hours).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("current_rows")))


def run_streaming_aggregate(spark: SparkSession, source_path: str, schema: StructType, aggregate, root: str,
                            files_per_batch: int | None = None, source_format: str = "parquet",
                            file_filter: str | None = None) -> DataFrame:
    """Run ``aggregate`` over every file under ``source_path`` as a stream; return the published result."""
    out = f"{root.rstrip('/')}/result"
    stream = file_stream(spark, source_path, schema, files_per_batch, source_format, file_filter)

    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.overwrite(batch, out)

    result = aggregate(stream)
    consume_available(spark, result.writeStream.outputMode("complete").foreachBatch(publish), root, STATE_PARTITIONS)
    if not storage.path_exists(spark, out):
        return spark.createDataFrame([], result.schema)
    return storage.read_folder(spark, out, result.schema, storage.DEFAULT_FORMAT)
