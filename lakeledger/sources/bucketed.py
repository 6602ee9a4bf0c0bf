"""Tables stored by the key that they are joined on.

Rows with equal keys lie in the same bucket of every table, so joins and aggregates on that key read each table where it lies
instead of shuffling it.  That pays for tables that several jobs join each night: the shuffle is done once, in storing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.sources.catalog import ensure_database
from lakeledger.sources.tables import Tables, run_folder

#: What describes a customer is stored by customer, what describes a loan by loan.
JOIN_KEYS = {"t_customer": "id", "t_customer_install_info": "customer_id", "t_whitelist_old_customer": "customer_id",
             "t_record_personal_info": "customer_id", "t_record_employment": "customer_id", "t_record_contact": "customer_id",
             "t_record_file": "customer_id", "t_loan_app": "id", "t_loan_app_status_log": "loan_app_id", "t_lpay": "loan_app_id"}


def store_by_key(rows: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Write ``rows`` to the new folder ``path`` in ``buckets`` buckets of ``key``, and let the catalog name ``table`` mean them.

    Tables are joined without a shuffle if they have the same number of buckets.  Choose it as for shuffle partitions: a bucket
    is read by one task.  A key with very many rows is written by several tasks.  The files that ``table`` had before stay.
    """
    (rows.hint("rebalance", key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))


class KeyedTables(Tables):
    """The tables of a database stored by JOIN_KEYS: ``KeyedTables(spark, "lending")["t_loan_app"]``."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, "")
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def path(self, name: str) -> str:
        found = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.database}.{name}").where("col_name = 'Location'")
        return found.first()["data_type"]


def store_tables(tables: Tables, database: str, buckets: int | None = None) -> KeyedTables:
    """Store every table of JOIN_KEYS in ``database``, by default in as many buckets as the session has shuffle partitions."""
    spark = tables.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "by-key")
    ensure_database(spark, database)
    for name, key in JOIN_KEYS.items():
        store_by_key(tables[name], f"{database}.{name}", key, buckets, f"{folder}/{name}")
    return KeyedTables(spark, database)
