"""Copying operational tables into columnar folders with parallel key-range reads.

Sources are JDBC tables (the production case: each key range becomes one
database query, so the copy runs as many parallel readers) or any DataFrame
(a catalog table or a folder of files, scanned once and written in key ranges).  Bounds are measured live before
splitting.  A manifest copy records each finished table in a progress folder,
so a restarted run skips finished tables and rewrites the unfinished one from
scratch.
"""

from __future__ import annotations

import json
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeledger.sources import storage
from lakeledger.sources.ranged import FrameSource, JdbcSource, ranged_read
from lakeledger.sources.tables import Tables, run_folder

REPORT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_copied", LongType()),
                            StructField("min_id", LongType()), StructField("max_id", LongType())])

# The warehouse tables copied by the nightly manifest; the whitelist has no key column.
MANIFEST_TABLES = ("t_customer", "t_customer_install_info", "t_whitelist_old_customer", "t_loan_app",
                   "t_loan_app_status_log", "t_lpay", "t_record_personal_info", "t_record_employment",
                   "t_record_contact", "t_record_file", "t_contact")
KEYED_TABLES = tuple(t for t in MANIFEST_TABLES if t != "t_whitelist_old_customer")
# A key range read from files should cover at least this many keys: narrower
# ranges only make small files.
FILE_KEYS_PER_RANGE = 10_000


def key_bounds(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: smallest and largest non-NULL key (both NULL when there is none)."""
    return df.agg(F.min(key).cast("bigint").alias("min_id"), F.max(key).cast("bigint").alias("max_id"))


def key_bounds_profile(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """One row per table with its key bounds, numbered by table name, shaped like a manifest."""
    rows = None
    for ordinal, name in enumerate(sorted(tables), start=1):
        row = tables[name].agg(F.lit(name).alias("table_name"), F.min(key).cast("bigint").alias("lower_bound"),
                               F.max(key).cast("bigint").alias("upper_bound"), F.lit(ordinal).alias("ordinal"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


def even_key_ranges(tables: dict[str, DataFrame], ranges: int = 1000, key: str = "id") -> DataFrame:
    """At most ``ranges`` key ranges of each table, with about equal numbers of rows, and the exact number in each.

    One pass finds quantiles of the keys, a second counts between them.  A range exceeds an equal share by a tenth at most,
    unless a single key has more rows.  Bounds are keys of the table, both inclusive.  NULL keys are in no range.
    """
    found = reduce(DataFrame.unionByName, [t.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key"))
                                           for name, t in tables.items()]).where(F.col("key").isNotNull())
    shares = [i / ranges for i in range(1, ranges)]
    cuts = {name: np.unique(keys) for name, keys in found.groupBy("table_name").agg(
        F.percentile_approx("key", shares, 20 * ranges)).collect()}

    @F.arrow_udf("int")
    def range_of(names: pa.Array, keys: pa.Array) -> pa.Array:
        names, keys = names.dictionary_encode(), keys.to_numpy(zero_copy_only=False)
        numbers, of = np.zeros(len(keys), np.int32), names.indices.to_numpy()
        for i, name in enumerate(names.dictionary.to_pylist()):
            numbers[of == i] = np.searchsorted(cuts[name], keys[of == i]) + 1
        return pa.array(numbers)

    return (found.withColumn("range_no", range_of("table_name", "key")).groupBy("table_name", "range_no")
            .agg(F.min("key").alias("lower_id"), F.max("key").alias("upper_id"), F.count("*").alias("rows")))


def ingest_table(spark: SparkSession, source, target: str, max_splits: int | None = 1000, min_keys_per_split: int = 1,
                 fmt: str = storage.DEFAULT_FORMAT) -> tuple[str, int, int | None, int | None]:
    """Copy one source table into ``target`` (replacing it) and return (name, rows, min key, max key).

    The written copy is counted, so the report states what was actually
    stored.
    """
    frame, lo, hi, _ = ranged_read(spark, source, max_splits, min_keys_per_split)
    rows = storage.overwrite_counted(frame, target, fmt)
    return source.name, rows, lo, hi


def ingest_manifest(spark: SparkSession, sources: list, root: str, progress: str, max_splits: int | None = 1000,
                    fmt: str = storage.DEFAULT_FORMAT, min_keys_per_split: int = 1, at_once: int = 4) -> DataFrame:
    """Copy every source to ``<root>/<table>``, ``at_once`` at a time, and report per table in the order given.

    Small tables don't fill a cluster, and the last tasks of a large one leave
    it idle; copies that run side by side use those cores.  With Spark's fair
    scheduler each copy has a pool of its own.

    After a table's copy succeeds, its report row is recorded under
    ``progress``; a rerun skips recorded tables and rewrites any other from
    scratch, so no table is missing or copied twice.  After a failure no
    further copy starts, those under way are completed, and the error is raised.
    """
    def copy(source) -> tuple:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", source.name)
        record = f"{progress.rstrip('/')}/{source.name}.json"
        saved = storage.read_text_file(spark, record)
        if saved:
            entry = json.loads(saved)
        else:
            name, rows, lo, hi = ingest_table(spark, source, f"{root.rstrip('/')}/{source.name}", max_splits,
                                              min_keys_per_split, fmt)
            entry = {"table_name": name, "rows_copied": rows, "min_id": lo, "max_id": hi}
            storage.write_text_file(spark, record, json.dumps(entry))
        return entry["table_name"], entry["rows_copied"], entry["min_id"], entry["max_id"]

    with ThreadPoolExecutor(at_once) as pool:
        copies = [pool.submit(inheritable_thread_target(spark)(copy), source) for source in sources]
        if wait(copies, return_when=FIRST_EXCEPTION).not_done:
            pool.shutdown(wait=True, cancel_futures=True)
        failed = [c.exception() for c in copies if not c.cancelled() and c.exception()]
        if failed:
            raise failed[0]
    return spark.createDataFrame([c.result() for c in copies], REPORT_SCHEMA)


def folder_sources(spark: SparkSession, tables_dir: str, names=MANIFEST_TABLES) -> list[FrameSource]:
    """Warehouse tables of a folder as copy sources (keyed by ``id`` where they have one)."""
    t = Tables(spark, tables_dir)
    return [FrameSource(n, t[n], "id") for n in names]


def jdbc_sources(url: str, names, properties: dict) -> list[JdbcSource]:
    """Database tables as copy sources."""
    return [JdbcSource(url, n, dict(properties)) for n in names]


def run_key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_bounds(Tables(spark, tables_dir)["t_loan_app_status_log"])


def run_key_bounds_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return key_bounds_profile({n: t[n] for n in KEYED_TABLES})


def run_even_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return even_key_ranges({n: t[n] for n in KEYED_TABLES})


def run_ingest_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy the loan status log by key ranges and return the written copy."""
    source = folder_sources(spark, tables_dir, ["t_loan_app_status_log"])[0]
    path = target or run_folder(spark, "ingest_table")
    ingest_table(spark, source, path, max_splits=None, min_keys_per_split=FILE_KEYS_PER_RANGE)
    return storage.read_folder(spark, path, source.frame.schema)


def run_ingest_manifest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    base = root or run_folder(spark, "ingest_manifest")
    return ingest_manifest(spark, folder_sources(spark, tables_dir), f"{base}/tables", f"{base}/progress",
                           max_splits=None, min_keys_per_split=FILE_KEYS_PER_RANGE)


# --- The same results in plain SQL ---

KEY_BOUNDS_SQL = "SELECT min(id) AS min_id, max(id) AS max_id FROM t_loan_app_status_log"

KEY_BOUNDS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, min(id) AS lower_bound, max(id) AS upper_bound, {i} AS ordinal FROM {n}"
    for i, n in enumerate(sorted(KEYED_TABLES), start=1))

INGEST_TABLE_SQL = "SELECT * FROM t_loan_app_status_log"

INGEST_MANIFEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_copied, "
    + ("min(id) AS min_id, max(id) AS max_id" if n in KEYED_TABLES
       else "CAST(NULL AS BIGINT) AS min_id, CAST(NULL AS BIGINT) AS max_id")
    + f" FROM {n}" for n in MANIFEST_TABLES)
