"""Catalog tables over shared folders: create, list, register and drop partitions.

Only partition *values* reach the driver (one small row per date), never table
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeledger.sources.storage import DEFAULT_FORMAT

_PARTITION_BATCH = 200
# Directory value under which Hive-style layouts store a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(table)}"


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (int,)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    if spark.catalog.databaseExists(database):
        return
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}{loc}")


def create_external_table(spark: SparkSession, name: str, path: str, schema: StructType,
                          partition_by: tuple[str, ...] = (), fmt: str = DEFAULT_FORMAT) -> None:
    """(Re)define a catalog table over ``path`` without touching the files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(quote_ident(c) for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt}{part} LOCATION '{path}'")


def partition_spec(by: tuple[str, ...], values) -> str:
    return "PARTITION (" + ", ".join(f"{quote_ident(c)}={_sql_literal(v)}" for c, v in zip(by, values)) + ")"


def partition_folder(by: tuple[str, ...], values) -> str:
    """The folder of a partition under the table's own: ``year=2020/month=06``."""
    return "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(by, values))


def add_partitions(spark: SparkSession, name: str, by: tuple[str, ...], folders: dict[tuple, str]) -> None:
    """List partitions that each have a folder of their own, anywhere."""
    specs = [f"{partition_spec(by, values)} LOCATION '{folder}'" for values, folder in folders.items()]
    for i in range(0, len(specs), _PARTITION_BATCH):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs[i:i + _PARTITION_BATCH])}")


def listed_partitions(spark: SparkSession, name: str, by: tuple[str, ...]) -> set[tuple]:
    """Partition values the catalog lists for a table, typed like the partition columns."""
    table = spark.table(name)
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    out = set()
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        parts = dict(kv.split("=", 1) for kv in row[0].split("/"))
        values = [None if parts[c] == NULL_PARTITION else parts[c] for c in by]
        out.add(tuple(int(v) if v is not None and types[c] in ("int", "bigint") else v for c, v in zip(by, values)))
    return out


def partition_values(df: DataFrame, by: tuple[str, ...]) -> set[tuple]:
    """Distinct partition values present in ``df`` (a handful of dates, aggregated on the cluster)."""
    return {tuple(r) for r in df.select(*by).distinct().collect()}


def register_partitions(spark: SparkSession, name: str, present: set[tuple],
                        by: tuple[str, ...] = ("year", "month", "day")) -> tuple[int, int]:
    """Make the catalog list exactly ``present``: add missing partitions
    (idempotently) and drop those that no longer hold rows.  Returns (added, dropped)."""
    listed = listed_partitions(spark, name, by)
    to_add, to_drop = list(present - listed), list(listed - present)
    for i in range(0, len(to_add), _PARTITION_BATCH):
        specs = " ".join(partition_spec(by, v) for v in to_add[i:i + _PARTITION_BATCH])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    for i in range(0, len(to_drop), _PARTITION_BATCH):
        specs = ", ".join(partition_spec(by, v) for v in to_drop[i:i + _PARTITION_BATCH])
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    return len(to_add), len(to_drop)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"{name} has no location")
    return rows[0]["data_type"]
