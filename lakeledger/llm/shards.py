"""Assign rows to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, with no table of ring positions to keep.  As the number of
shards grows from 1 up, a key moves to the newest shard with probability 1 / shards and otherwise stays; the function jumps
from one move of a key to the next.  So one more shard takes rows only into itself, and no more than its fair share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.sources.tables import read_table

SHARDS = 16
#: Keys move about ln(shards) times.  The rare key with more moves than this takes a longer loop.
USUAL_MOVES = 48
#: Parts of a shard that are numbered apart, so that no task sorts a whole shard.
PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key.  All NULL keys share one shard."""
    def move(state: Column, _: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11).cast("double") + 1) / float(1 << 53)
        after = F.least(F.floor((state["next"] + 1) / chance).cast("double"), F.lit(float(shards))).cast("long")
        return F.when(state["next"] < shards, F.struct(state["next"].alias("at"), after.alias("next"))).otherwise(state)

    def run(moves: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(moves)), start, move)

    usual = run(min(shards, USUAL_MOVES))
    if shards <= USUAL_MOVES:
        return usual["at"].cast("int")
    return F.when(usual["next"] >= shards, usual["at"]).otherwise(run(shards)["at"]).cast("int")


def numbered(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each shard.

    Every shard is numbered in many parts at once, and each part starts where the ones before it end.  Rows that are equal
    in all of ``order`` are numbered in any order.
    """
    part, before, here = ("_".join([name, *rows.columns]) for name in ("part", "before", "here"))
    split = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (split.groupBy(shard, part).agg(F.count("*").alias(here))
              .select(shard, part, F.coalesce(F.sum(here).over(earlier), F.lit(0)).alias(before)))
    inside = F.row_number().over(Window.partitionBy(shard, part).orderBy(*order))
    return (split.withColumn(here, inside).join(starts, [shard, part])
            .select(*rows.columns, (F.col(before) + F.col(here) - 1).alias(slot)))


def document_shards(documents: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every document goes: its shard, its place there, and its shard if there were one more.

    ``size`` counts the bytes of the text and one more; a NULL text has no bytes.  Repeated rows all stay, in one shard.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = documents.select(F.col(doc_id).alias("doc_id"), (F.octet_length(raw) + 1).cast("long").alias("size"),
                              F.crc32(raw).alias("text_crc32"), F.lit("key").alias("law"),
                              jump_shard(F.col(doc_id), shards).alias("shard"), jump_shard(F.col(doc_id), shards + 1).alias("grown_shard"))
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return numbered(placed, "shard", ["doc_id", "size", "text_crc32"]).select(columns)


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return document_shards(read_table(spark, tables_dir, "documents"))
