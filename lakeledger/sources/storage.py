"""File sinks: plain, partitioned, dynamically partitioned and staged overwrites.

Partitioned writes carry a ``rebalance`` hint on the partition columns, so
adaptive execution keeps each date in few files yet splits a date that holds
a large share of the rows over several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "orc"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (staging, scratch)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small record file atomically: written under a hidden temporary
    name, then renamed to ``path``, so a reader sees either no file or the
    whole file.  ``path`` must not exist yet (records are never rewritten)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(f"record {path} already exists")


def latest_record(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Text of the newest published record named ``<prefix>...`` in ``folder`` (by name), if any."""
    names = sorted(n for n in list_files(spark, folder) if n.startswith(prefix) and not n.startswith("_"))
    return read_text_file(spark, f"{folder.rstrip('/')}/{names[-1]}") if names else None


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace a folder with the unpartitioned content of ``df``."""
    df.write.mode("overwrite").format(fmt).save(path)


def overwrite_counted(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Replace a folder with ``df`` and return the number of rows actually written.

    The written copy is counted (a scan that reads no columns).  Observed
    metrics would save that scan, but in this Spark version a session that
    has used them can no longer serialize some later ML tasks.
    """
    overwrite(df, path, fmt)
    return read_folder(df.sparkSession, path, df.schema, fmt).count()


def overwrite_partitioned(df: DataFrame, path: str, by: tuple[str, ...] = ("year", "month", "day"),
                          fmt: str = DEFAULT_FORMAT) -> None:
    """Replace a whole partitioned folder: partitions absent from ``df`` disappear."""
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*by).format(fmt).save(path))


def overwrite_present_partitions(df: DataFrame, path: str, by: tuple[str, ...] = ("year", "month", "day"),
                                 fmt: str = DEFAULT_FORMAT) -> None:
    """Replace only the partitions that occur in ``df``; every other partition stays as it is.

    A partition that the new data leaves empty is not touched, so this sink
    suits appends and corrections of whole days, not merges that may empty a
    day (use :func:`overwrite_partitioned` or :func:`staged_overwrite` there).
    """
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).format(fmt).save(path))


def read_folder(spark: SparkSession, path: str, schema: StructType | None = None,
                fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a folder; with ``schema``, partition columns keep their declared types
    (two-digit month text stays '06' instead of being inferred as 6)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def staged_overwrite(spark: SparkSession, df: DataFrame, target: str, staging: str,
                     by: tuple[str, ...] | None = None, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace ``target`` with ``df`` even when ``df`` reads ``target`` itself.

    Overwriting a folder while reading it would delete the input before it is
    read.  The result is therefore first written in full to ``staging`` (a
    folder unique to this run and table); only then is the target replaced
    from the staged copy.  A failure before that point leaves the target
    whole; a failure during the replace leaves the staged copy to recover
    from.  Staging is removed only after the replace succeeded.  Returns the
    target read back.
    """
    overwrite(df, staging, fmt)
    staged = read_folder(spark, staging, df.schema, fmt)
    if by:
        overwrite_partitioned(staged, target, by, fmt)
    else:
        overwrite(staged, target, fmt)
    remove_own_folder(spark, staging)
    return read_folder(spark, target, df.schema, fmt)
