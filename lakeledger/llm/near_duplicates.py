"""Near-duplicate documents by weighted minwise hashing with darts.

A text is a weighted set of five-word shingles; the weight is how often a shingle occurs.  Every unit of weight is hit by
the same random darts in every text that holds it.  A dart has a time and one of ``COORDINATES`` places, and the earliest
dart of each place forms the signature, so two texts agree in a place with a probability equal to their weighted Jaccard
similarity.  The number of darts thrown depends on the size of the signature, hardly on that of the text.

Texts that agree in a whole band of places are candidates, and an exact comparison of their shingles decides.  Equal texts
are folded into one representative first.  In every band each candidate is compared with the first of its group, which
settles large groups of copies in one step per copy.  Where a group still spans several classes, every text of it is
compared with every text of the other classes.  Such groups are cut into cells of bounded size, and each pair of cells is
compared on its own, so that a large group spreads over many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from lakeledger.llm.words import FOLDED, MULTIPLIER, Words, hash_words, in_slices, mixed, shingles, text_bytes
from lakeledger.operators.graph import connected_components
from lakeledger.sources.tables import read_table, run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES, BANDS = 100, 20
#: Darts per text beyond the COORDINATES * ln(COORDINATES) that fill every place on average.
SPARE_DARTS = 6 * COORDINATES
#: Weight units in a cell of a band group, and what a text counts for besides its own.
CELL_UNITS, TEXT_UNITS = 1 << 18, 100


def weight_units(pieces: Words) -> np.ndarray:
    """A hash for every unit of weight: the n-th occurrence of a shingle in a text is its n-th unit."""
    text = np.repeat(np.arange(len(pieces.starts) - 1, dtype=np.uint64), pieces.counts)
    salted = mixed(pieces.hashes + text * np.uint64(MULTIPLIER))
    order = np.argsort(salted, kind="stable")
    ordered = salted[order]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(ordered)]
    begins = np.flatnonzero(first)
    number = np.arange(len(ordered)) - np.repeat(begins, np.diff(np.append(begins, len(ordered))))
    units = np.empty_like(salted)
    units[order] = mixed(pieces.hashes[order] ^ (number.astype(np.uint64) * np.uint64(MULTIPLIER)))
    return units


def dart_signatures(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the 32-bit names of the earliest dart in each place, as one row.  An empty text has zeros."""
    text = np.repeat(np.arange(len(counts)), counts)
    until = ((COORDINATES * np.log(COORDINATES) + SPARE_DARTS) / np.maximum(counts, 1)).astype(np.float32)
    earliest = np.full(len(counts) * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    time, seed = np.zeros(len(units), np.float32), units
    while len(seed):
        seed = mixed(seed + np.uint64(MULTIPLIER))
        time = time - np.log(((seed >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24))
        thrown = time < until[text]
        text, time, seed = text[thrown], time[thrown], seed[thrown]
        name = mixed(seed)
        place = text * COORDINATES + (name % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(earliest, place, time.view(np.uint32).astype(np.uint64) << np.uint64(32) | name >> np.uint64(32))
    return (earliest & np.uint64(0xFFFFFFFF)).reshape(-1, COORDINATES)


SIGNATURE = StructType([StructField("key", BinaryType()), StructField("bands", ArrayType(LongType()))])


@F.arrow_udf(SIGNATURE)
@in_slices
def signature(texts: pa.Array) -> pa.Array:
    """The identity of the word sequence and one hash for each band; the key of a text without words is NULL."""
    words = hash_words(*text_bytes(texts), FOLDED)
    pieces = shingles(words, SHINGLE_WORDS)
    names = dart_signatures(weight_units(pieces), pieces.counts).reshape(len(texts), BANDS, -1)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), names.shape[:2])
    for i in range(names.shape[2]):
        bands = mixed(bands * np.uint64(MULTIPLIER) + names[:, :, i])
    raw = words.hashes.tobytes()
    keys = [hashlib.blake2b(raw[8 * a:8 * b], digest_size=16).digest() if b > a else None
            for a, b in zip(words.starts[:-1], words.starts[1:])]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(bands.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), lists], ["key", "bands"])


@F.arrow_udf(ArrayType(IntegerType()))
@in_slices
def shingle_units(texts: pa.Array) -> pa.Array:
    """The weight units of each text as 32-bit hashes; shared units over all units is the weighted similarity."""
    pieces = shingles(hash_words(*text_bytes(texts), FOLDED), SHINGLE_WORDS)
    units = (weight_units(pieces) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(pieces.starts, pa.int32()), pa.array(units))


def _similar(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """The pairs (a, b) of different texts whose shingles reach SIMILARITY."""
    both = (pairs.join(units.select(F.col("id").alias("a"), F.col("units").alias("x")), "a")
            .join(units.select(F.col("id").alias("b"), F.col("units").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    total = F.size(F.array_distinct("x")) + F.size(F.array_distinct("y")) - shared
    return both.where(shared >= SIMILARITY * total).select("a", "b")


def duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, n_links) for every distinct document id.

    ``class_id`` is the smallest id among the documents connected by links, and ``n_links`` counts the verified links of a
    document's text to different texts.  Words are compared without case and punctuation.  A document without words, or
    one that is like no other, is a class of its own.  Rows without an id are left out.  Ids must be integers; where an id
    repeats, its texts count as one document in the same class.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "near-duplicates")
    rows = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows.select("id", signature("text").alias("s")).select("id", "s.*").write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")
    texts = signatures.where("key is not null").groupBy("key").agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands"))
    second = F.transform("bands", lambda band, i: F.struct(band.alias("band"), F.get("bands", (i + 1) % BANDS).alias("beside")))
    texts.select("rep", F.inline(second)).write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    first = bands.groupBy("band").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    bands.join(first, "band").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    wanted = shared.select(F.col("rep").alias("id")).distinct()
    chosen = rows.join(wanted.hint("merge"), "id", "left_semi").select("id", shingle_units("text").alias("units"))
    chosen.groupBy("id").agg(F.first("units").alias("units")).write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")

    tested = shared.where("rep != first").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    _similar(tested, units).write.parquet(f"{folder}/links-0")
    links = spark.read.parquet(f"{folder}/links-0")
    _still_apart(shared, _classes(links), units).write.parquet(f"{folder}/apart")
    _links_across(spark.read.parquet(f"{folder}/apart"), units).write.parquet(f"{folder}/links-1")
    links = links.unionByName(spark.read.parquet(f"{folder}/links-1"))
    classes = _classes(links)
    linked = (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
              .select(F.explode(F.array("a", "b")).alias("rep")).groupBy("rep").count())
    by_text = (texts.select("key", "rep").join(classes, "rep", "left").join(linked, "rep", "left")
               .select("key", F.coalesce("class", "rep").alias("class"), F.coalesce("count", F.lit(0)).alias("n_links")))
    return (signatures.select("id", "key").join(by_text, "key", "left")
            .groupBy(F.col("id").alias("doc_id"))
            .agg(F.least(F.min("class"), F.first("id")).alias("class_id"), F.coalesce(F.max("n_links"), F.lit(0)).alias("n_links")))


def _classes(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b", "rep", "class")


def _still_apart(shared: DataFrame, classes: DataFrame, units: DataFrame) -> DataFrame:
    """(band, rep, class, weight) of every text in the band groups that span several classes."""
    members = shared.join(classes, "rep", "left").select("band", "rep", F.coalesce("class", "rep").alias("class"))
    several = members.groupBy("band").agg((F.min("class") != F.max("class")).alias("several")).where("several").select("band")
    weights = units.select(F.col("id").alias("rep"), (F.size("units") + TEXT_UNITS).cast("long").alias("weight"))
    return members.join(several, "band").join(weights, "rep")


def _links_across(apart: DataFrame, units: DataFrame) -> DataFrame:
    """Links (a, b) that connect all classes with similar texts in a common band group.

    A class that fills a cell has cells of its own, which needn't be compared with each other; smaller ones share cells."""
    classes = apart.groupBy("band", "class").agg(F.sum("weight").alias("weight")).withColumn(
        "parts", F.when(F.col("weight") >= CELL_UNITS, F.ceil(F.col("weight") / CELL_UNITS)))
    cells = classes.groupBy("band").agg(
        F.ceil(F.coalesce(F.sum(F.when(F.col("parts").isNull(), F.col("weight"))), F.lit(0)) / CELL_UNITS).alias("mixed"),
        F.collect_list(F.when(F.col("parts").isNotNull(), F.struct("class", "parts"))).alias("own"))
    cells = cells.select("band", "mixed", F.expr("""concat(
        transform(if(mixed > 0, sequence(1L, mixed), array()), p -> struct(cast(null as bigint) as owner, p as part)),
        flatten(transform(own, o -> transform(sequence(1L, o.parts), p -> struct(o.class as owner, p as part)))))""").alias("cells"))
    owned = classes.where("parts is not null").select("band", "class", "parts")
    placed = apart.join(owned, ["band", "class"], "left").join(cells, "band").withColumn("cell", F.expr("""struct(
        if(parts is null, null, class) as owner,
        1L + if(parts is null, pmod(xxhash64(class), mixed), pmod(xxhash64(rep), parts)) as part)"""))
    met = placed.select("band", "rep", "class", "cell", F.explode(F.expr(
        "filter(cells, c -> cell.owner is null or not c.owner <=> cell.owner)")).alias("other"))
    blocks = met.select("band", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "rep", "class",
                        (F.col("cell") <= F.col("other")).alias("is_low"))
    held = blocks.join(units.select(F.col("id").alias("rep"), "units"), "rep")
    return held.groupBy("band", "low", "high").applyInArrow(link_classes, "a long, b long").distinct()


def link_classes(block: pa.Table) -> pa.Table:
    """Compare the texts of two cells, or of one with itself.  Classes that a link connects count as one from then on."""
    names, label, is_low = (block[name].to_numpy() for name in ("rep", "class", "is_low"))
    label, lists = label.copy(), block["units"].combine_chunks()
    row = np.repeat(np.arange(len(names)), lists.value_lengths().to_numpy())
    held = np.unique(row.astype(np.uint64) << np.uint64(32) | lists.flatten().to_numpy().view(np.uint32))
    sizes = np.bincount((held >> np.uint64(32)).astype(np.int64), minlength=len(names))
    names_of_units, codes = np.unique(held & np.uint64(0xFFFFFFFF), return_inverse=True)
    begins = np.concatenate(([0], np.cumsum(sizes)))
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(~is_low) if 0 < len(low) < len(names) else np.arange(len(names))
    wanted = codes[np.isin(np.repeat(np.arange(len(names)), sizes), high)]
    at = np.cumsum(sizes[high]) - sizes[high]
    marked, found = np.zeros(len(names_of_units), np.uint8), []
    for i in low:
        if (label[high] == label[i]).all():
            continue
        own = codes[begins[i]:begins[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[wanted], at, dtype=np.int64)
        marked[own] = 0
        similar = (shared >= SIMILARITY * (sizes[i] + sizes[high] - shared)) & (label[high] != label[i])
        if similar.any():
            joined, first = np.unique(label[high[similar]], return_index=True)
            found += [(names[i], b) for b in names[high[similar][first]]]
            label[np.isin(label, joined)] = label[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.ascontiguousarray(a), "b": np.ascontiguousarray(b)})


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without those that have a near-duplicate with a smaller id."""
    classes = duplicate_classes(documents, doc_id, text)
    extra = classes.where("class_id != doc_id").select(F.col("doc_id").alias(doc_id))
    return documents.join(extra.hint("merge"), doc_id, "left_anti")


def run_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
