"""Keep a snapshot current by merging a change-log stream, one micro-batch at a time.

The winner of each key over everything that has arrived is a streaming
aggregate.  Spark keeps it in its state store, deletes included, so a late
change older than a delete cannot revive the key, and hands each batch only
the keys that it touched.  Their winners replace those keys' rows in the
snapshot, which is published as a release (``sources/releases``): a batch
writes only the key ranges it touches (change logs mostly touch recent keys),
and readers of the catalog table always see a whole snapshot without any
deleted key.

Structured Streaming's checkpoint records which input files each batch
consumed, so a restart neither skips nor re-reads input.  A batch replayed
after a failure publishes the same winners again, which is harmless.
For many keys choose the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps them on disk.

Every batch has a fixed cost (state of all partitions, a release), so batches
are cut by size: many small files make no more batches than a few large ones.
A batch that touches all key ranges rewrites the whole snapshot, so a merge
takes at least as many bytes at once as the snapshot holds; rewriting then
stays in proportion to the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeledger.functions.timeparts import with_date_partitions
from lakeledger.operators import cdc
from lakeledger.operators.joins import broadcast_if_small
from lakeledger.sources import catalog, storage
from lakeledger.sources.releases import Releases, database_in

SNAPSHOT, FIRST, RANGE = "snapshot", "first_release", "_range"
# Size of the files that a micro-batch takes, unless the caller sets a number of files.
BATCH_BYTES = 1 << 30
# Bytes of a micro-batch for each partition of the merge's state.
STATE_BYTES = 1 << 24


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None,
                source_format: str = "parquet", file_filter: str | None = None, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of the files in folder ``path`` (optionally only names matching ``file_filter``).

    A micro-batch takes ``files_per_batch`` files if that is given, else files of about ``bytes_per_batch`` together.
    """
    reader = spark.readStream.format(source_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.load(path)


def consume_available(spark: SparkSession, writer: DataStreamWriter, root: str, state_partitions: int) -> None:
    """Run a stream with state over all input present at start, continuing from the checkpoint under ``root``.

    Every task that updates state reports figures of all state partitions to Spark's driver, so this traffic grows with the
    square of their number.  There are at most ``state_partitions``, fewer if the session shuffles into fewer.  The number
    is fixed when the checkpoint is made.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, min(int(usual), state_partitions))
    try:  # the stream takes a copy of the settings as it starts
        query = writer.option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(setting, usual)
    query.awaitTermination()


def newest_by_key(log: DataFrame, payload: list[str], key: str = "id") -> DataFrame:
    """The winning change of each key so far, as a streaming aggregate; changes without a time don't count.

    Times decide, then sequences (NULL as 0), then a delete beats other kinds; remaining ties go by the row's content, as in
    ``cdc.winner_order``.
    """
    order = F.struct((-F.unix_micros("etldate")).alias("age"), (-F.coalesce("etlindex", F.lit(0))).alias("before"),
                     (~F.col("kind").eqNullSafe(cdc.DELETE)).alias("stays"), "etldate", "etlindex", "kind", *payload)
    return log.where(F.col("etldate").isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("newest")).select(
        "newest.etldate", "newest.etlindex", "newest.kind", *(f"newest.{c}" for c in payload))


class StreamingMerge:
    """The published snapshot of one keyed table, kept current from batches of winning changes."""

    def __init__(self, releases: Releases, snapshot: DataFrame, staging: str, key: str = "id", range_width: int = 1_000_000):
        self.releases, self.staging, self.key = releases, staging, key
        self.range = F.floor(F.col(key) / range_width).cast("long")
        self.payload = cdc.payload_columns(snapshot.columns)
        self.columns = ["etldate", *self.payload, *cdc.PARTITIONS]
        if SNAPSHOT not in releases.latest()["datasets"]:
            with releases.draft() as draft:
                draft.write(SNAPSHOT, snapshot.select(*self.columns).withColumn(RANGE, self.range), (RANGE,))
                draft.notes[FIRST] = draft.number

    def stored_bytes(self) -> int:
        """Size of the snapshot as it was first stored."""
        first = self.releases.release(self.releases.latest()["notes"][FIRST])
        return storage.folder_bytes(self.releases.spark, first["datasets"][SNAPSHOT]["folder"])

    def publish_batch(self, winners: DataFrame, batch_id: int) -> None:
        """Put the winners of the touched keys into the snapshot, unless the row that a key started with is newer."""
        spark, key, folder = self.releases.spark, self.key, f"{self.staging}/batch-{batch_id}"
        storage.overwrite(winners, folder)
        winners = storage.read_folder(spark, folder, winners.schema)
        touched = broadcast_if_small(winners.select(F.col(key).alias("_k")))
        of_touched = lambda rows: rows.join(touched, F.col(key).eqNullSafe(F.col("_k")), "left_semi")
        first = of_touched(self.releases.read(SNAPSHOT, self.releases.latest()["notes"][FIRST])).select(
            F.col(key).alias("_first"), F.col("etldate").alias("_since"))
        older = F.col(key).eqNullSafe(F.col("_first")) & (
            (F.col("_since") > F.col("etldate")) | ((F.col("_since") == F.col("etldate")) & (F.col("etlindex") < 0)))
        applied = winners.join(first, older, "left_anti")
        rows = with_date_partitions(cdc.alive(applied).select("etldate", *self.payload, *[F.lit(None).alias(p) for p in cdc.PARTITIONS]))
        ranges = catalog.partition_values(applied.withColumn(RANGE, self.range), (RANGE,))
        if ranges:
            current, changed = self.releases.read(SNAPSHOT), applied.select(F.col(key).alias("_c"))
            in_ranges = F.coalesce(F.col(RANGE).cast("string"), F.lit("none")).isin([str("none" if r is None else r) for r, in ranges])
            kept = current.where(in_ranges).join(changed, F.col(key).eqNullSafe(F.col("_c")), "left_anti")
            with self.releases.draft() as draft:
                draft.replace_partitions(SNAPSHOT, kept.unionByName(rows.withColumn(RANGE, self.range)), ranges)
        storage.remove_own_folder(spark, folder)


def apply_changes_stream(spark: SparkSession, snapshot: DataFrame, log_path: str, log_schema: StructType, root: str,
                         files_per_batch: int | None = None, range_width: int = 1_000_000, source_format: str = "parquet", file_filter: str | None = None) -> DataFrame:
    """Merge every change file under ``log_path`` into ``snapshot`` as a stream and return the result.

    Runs with an available-now trigger: all input present at start is
    consumed in batches, then the query stops.  A batch takes ``files_per_batch``
    files if that is given, else files as large as the snapshot, 1 GB at least.
    Calling it again with the same ``root`` continues from the checkpoint with
    any new files.  ``file_filter`` (a glob on file names) picks the log's files
    in a shared folder.
    """
    releases = database_in(spark, root)
    merge = StreamingMerge(releases, snapshot, f"{root.rstrip('/')}/staging", range_width=range_width)
    batch_bytes = max(BATCH_BYTES, merge.stored_bytes())
    stream = file_stream(spark, log_path, log_schema, files_per_batch, source_format, file_filter, batch_bytes)
    writer = newest_by_key(stream, merge.payload).writeStream.outputMode("update").foreachBatch(merge.publish_batch)
    consume_available(spark, writer, root, batch_bytes // STATE_BYTES)
    return spark.table(catalog.qualified(releases.database, SNAPSHOT))
