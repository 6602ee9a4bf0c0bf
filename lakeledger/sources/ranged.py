"""Sources copied by parallel key-range reads: JDBC tables and any DataFrame.

A copy first measures the live key bounds (so stale hints cannot skew the
splits), then copies ``n`` key ranges in parallel: a database gets one query for
each range, files are scanned once.  In queries the first range also takes NULL
keys and keys below the lower bound and the last range takes keys above the
upper bound, so every row is read exactly once whatever the bounds.  A source
without a key, or with no non-NULL key, is read in one unsplit scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.sources.catalog import quote_ident


def split_count(lower: int, upper: int, max_splits: int, min_keys_per_split: int = 1) -> int:
    """Number of key ranges: the key span divided into ranges of at least
    ``min_keys_per_split`` keys, capped at ``max_splits``, at least 1."""
    span = upper - lower + 1
    return max(1, min(max_splits, span // max(1, min_keys_per_split)))


def key_range_predicates(key: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates covering every row exactly once in ``n`` contiguous key ranges."""
    k = quote_ident(key)
    if n <= 1:
        return ["1 = 1"]
    stride = (upper - lower + 1) // n or 1
    cuts = [lower + stride * i for i in range(1, n)]
    preds = [f"{k} < {cuts[0]} OR {k} IS NULL"]
    preds += [f"{k} >= {a} AND {k} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{k} >= {cuts[-1]}")
    return preds


@dataclass(frozen=True)
class JdbcSource:
    """A database table read over JDBC; the bounds query runs inside the database."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    key: str | None = "id"
    fetch_size: int = 10_000

    @property
    def name(self) -> str:
        return self.table

    def _reader(self, spark: SparkSession):
        r = spark.read.format("jdbc").option("url", self.url).option("fetchsize", str(self.fetch_size))
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def bounds(self, spark: SparkSession) -> tuple[int | None, int | None]:
        k = quote_ident(self.key).replace("`", '"')
        q = f'SELECT MIN({k}) AS lo, MAX({k}) AS hi FROM {self.table}'
        row = self._reader(spark).option("query", q).load().collect()[0]
        return (None if row[0] is None else int(row[0]), None if row[1] is None else int(row[1]))

    def read_all(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark).option("dbtable", self.table).load()

    def read_ranges(self, spark: SparkSession, lower: int, upper: int, n: int) -> DataFrame:
        """One database query for each key range."""
        props = dict(self.properties)
        props.setdefault("fetchsize", str(self.fetch_size))
        preds = [p.replace("`", '"') for p in key_range_predicates(self.key, lower, upper, n)]
        return spark.read.jdbc(self.url, self.table, predicates=preds, properties=props)


@dataclass(frozen=True)
class FrameSource:
    """Any DataFrame (a catalog table, a folder of files), scanned once and dealt out by key range.

    Ranges hold about equal numbers of rows, however unevenly the keys are spread.  Each file of the copy then holds one
    range, so later reads of a few keys skip the others.
    """

    table: str
    frame: DataFrame
    key: str | None = "id"

    @property
    def name(self) -> str:
        return self.table

    def bounds(self, spark: SparkSession) -> tuple[int | None, int | None]:
        row = self.frame.agg(F.min(self.key), F.max(self.key)).collect()[0]
        return (None if row[0] is None else int(row[0]), None if row[1] is None else int(row[1]))

    def read_all(self, spark: SparkSession) -> DataFrame:
        return self.frame

    def read_ranges(self, spark: SparkSession, lower: int, upper: int, n: int) -> DataFrame:
        if n <= 1:
            return self.frame
        # Rows without a key are all equal; where they are stored tells them apart, so they spread over several ranges.
        return self.frame.repartitionByRange(n, self.key, F.spark_partition_id())


def has_key(source, spark: SparkSession) -> bool:
    """Whether the source has its key column (for JDBC, from the table's schema only)."""
    if source.key is None:
        return False
    frame = source.frame if isinstance(source, FrameSource) else source.read_all(spark)
    return source.key in frame.columns


#: A key range copied from files holds about this many rows.
ROWS_PER_RANGE = 2_000_000


def ranged_read(spark: SparkSession, source, max_splits: int | None = 1000,
                min_keys_per_split: int = 1) -> tuple[DataFrame, int | None, int | None, int]:
    """Read a source in key ranges sized from its live bounds.

    ``max_splits`` limits the number of ranges, as a database limits its
    connections.  Without it a table of files gets as many ranges as its rows
    need, and at least one for each core.  Returns (frame, min_key, max_key,
    number of ranges).
    """
    if not has_key(source, spark):
        return source.read_all(spark), None, None, 1
    lo, hi = source.bounds(spark)
    if lo is None or hi is None:
        return source.read_all(spark), None, None, 1
    if max_splits is None:
        rows = source.frame.count() if isinstance(source, FrameSource) else 0
        max_splits = max(-(-rows // ROWS_PER_RANGE), spark.sparkContext.defaultParallelism)
    n = split_count(lo, hi, max_splits, min_keys_per_split)
    return source.read_ranges(spark, lo, hi, n), lo, hi, n
