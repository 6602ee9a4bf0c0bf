"""Groups of customers who share phones, devices or emergency contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.phone import normalize_phone
from lakeledger.operators.graph import connected_components
from lakeledger.sources.tables import Tables

#: Shorter numbers are placeholders and say nothing about a person.
PHONE_DIGITS = 8


def contact_graph_clusters(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, cluster_size) for every customer connected to another one.

    Customers are linked through the first holder of each shared identifier, so a number that thousands share makes
    thousands of links, not millions of pairs.
    """
    def phone(owner: str) -> tuple:
        return F.col(owner).alias("customer_id"), F.lit("phone").alias("kind"), normalize_phone("mobile").alias("value")

    known = customers.where("id is not null")
    devices = known.where("imei != ''").select(F.col("id").alias("customer_id"), F.lit("device").alias("kind"), F.col("imei").alias("value"))
    named = contacts.select(*phone("customer_id")).join(known.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    phones = known.select(*phone("id")).unionByName(named).where(F.length("value") >= PHONE_DIGITS)
    held = phones.unionByName(devices)
    shared = (held.groupBy("kind", "value").agg(F.min("customer_id").alias("first"), F.max("customer_id").alias("last"))
              .where("first != last").drop("last"))
    clusters = connected_components(held.join(shared, ["kind", "value"]), "customer_id", "first", "customer_id", "cluster_id")
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def run_contact_graph_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return contact_graph_clusters(t["t_customer"], t["t_contact"])
