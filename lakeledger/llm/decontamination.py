"""Find benchmark passages in documents with a prefix-filtered containment join.

A benchmark window (13 consecutive words of an item, or the whole of a shorter item) occurs in a document only if its
rarest word does.  So each window is indexed under that one word, the rarest by its count over all documents, with the
word's place in the window.  A document word that meets the index gives one possible place of the window, which must lie
inside the document; the words there are then compared one by one.  Frequent words never produce candidates.

Benchmarks are small beside a corpus, so their index travels to the documents.  It does so in blocks of a bounded number
of words, which makes its size independent of how many benchmarks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeledger.llm.words import FOLDED, Words, hash_words, in_slices, slices, text_bytes
from lakeledger.sources.tables import checkpoint_root, read_table

WINDOW_WORDS = 13
BLOCK_WORDS = 2_000_000
CANDIDATES_AT_ONCE = 1 << 20
FILTER_BITS = 22


@F.arrow_udf(ArrayType(LongType()))
@in_slices
def word_hashes(texts: pa.Array) -> pa.Array:
    words = hash_words(*text_bytes(texts), FOLDED)
    return pa.ListArray.from_arrays(pa.array(words.starts, pa.int32()), pa.array(words.hashes.view(np.int64)))


@dataclass
class Block:
    """Some whole benchmark items: the words of all, one after another, and the number of words in each."""

    items: list[str]
    words: np.ndarray
    counts: np.ndarray


def item_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[Block]:
    """Benchmark items streamed to the driver, one bounded block at a time."""
    names, parts, held = [], [], 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("i"), word_hashes(F.col(text)).alias("w"))
    for row in rows.where(F.size("w") > 0).toLocalIterator():
        if held and held + len(row["w"]) > block_words:
            yield Block(names, np.concatenate(parts), np.array([len(p) for p in parts]))
            names, parts, held = [], [], 0
        names.append(row["i"])
        parts.append(np.array(row["w"], np.int64).view(np.uint64))
        held += len(row["w"])
    if parts:
        yield Block(names, np.concatenate(parts), np.array([len(p) for p in parts]))


class _Filter:
    """A bitmap that passes every wanted hash and few others; the rest never reaches a binary search."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = wanted
        self.bits = np.zeros(1 << FILTER_BITS, bool)
        self.bits[wanted >> np.uint64(64 - FILTER_BITS)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        likely = np.flatnonzero(self.bits[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.wanted, hashes[likely]), len(self.wanted) - 1)
        return likely[self.wanted[at] == hashes[likely]]


def document_frequency(documents: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each hash of the sorted ``vocabulary`` occurs in all documents.  Each task sums its own rows first."""
    shared = documents.sparkSession.sparkContext.broadcast(_Filter(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        total = np.zeros(len(wanted.wanted), np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                hashes = hash_words(*text_bytes(texts), FOLDED).hashes
                total += np.bincount(np.searchsorted(wanted.wanted, hashes[wanted.places(hashes)]), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(total[at], pa.int64())], ["at", "n"])

    counted = documents.select(text).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counted:
        frequency[row["at"]] = row["n"]
    return frequency


class WindowIndex:
    """The windows of one block, sorted by their rarest word."""

    def __init__(self, block: Block, frequency: np.ndarray, vocabulary: np.ndarray, window: int):
        self.items, self.words = block.items, block.words
        firsts = np.cumsum(block.counts) - block.counts
        made = np.maximum(block.counts - window + 1, 1)
        item = np.repeat(np.arange(len(made)), made)
        start = np.repeat(firsts, made) + np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
        length = np.minimum(block.counts, window)[item]
        counts = np.append(frequency[np.searchsorted(vocabulary, self.words)], 0)
        rarest, fewest = np.zeros(len(start), np.int64), counts[start]
        for i in range(1, window):
            here = np.where(i < length, counts[np.minimum(start + i, len(self.words))], np.iinfo(np.int64).max)
            rarest, fewest = np.where(here < fewest, i, rarest), np.minimum(here, fewest)
        token = self.words[start + rarest]
        order = np.argsort(token, kind="stable")
        self.token, self.item, self.start, self.length, self.rarest = (x[order] for x in (token, item, start, length, rarest))
        self.filter = _Filter(self.token)

    def matches(self, document: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first word, last word + 1, item) of every window that occurs in the texts, a bounded number at a time."""
        found = self.filter.places(document.hashes)
        low = np.searchsorted(self.token, document.hashes[found], "left")
        many = np.searchsorted(self.token, document.hashes[found], "right") - low
        ends = np.cumsum(many)
        for first in range(0, int(ends[-1]) if len(ends) else 0, CANDIDATES_AT_ONCE):
            at = np.arange(first, min(first + CANDIDATES_AT_ONCE, int(ends[-1])))
            of = np.searchsorted(ends, at, "right")
            entry = low[of] + at - (ends[of] - many[of])
            begin = found[of] - self.rarest[entry]
            text = np.searchsorted(document.starts, found[of], "right") - 1
            fits = (begin >= document.starts[text]) & (begin + self.length[entry] <= document.starts[text + 1])
            entry, begin = entry[fits], begin[fits]
            for i in range(int(self.length.max())):
                inside = i < self.length[entry]
                same = ~inside
                same[inside] = document.hashes[begin[inside] + i] == self.words[self.start[entry[inside]] + i]
                entry, begin = entry[same], begin[same]
            yield begin, begin + self.length[entry], self.item[entry]


RUN = StructType([StructField("start", LongType()), StructField("end", LongType())])
FOUND = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
                    StructField("items", ArrayType(StringType()))])


def _lists(values: pa.Array, owner: np.ndarray, n: int) -> pa.Array:
    """One list for each of ``n`` owners from values sorted by owner."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def occurrences(spark: SparkSession, index: WindowIndex):
    """A column function text -> words of the text, its maximal runs of hit words, and the items found."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(FOUND)
    @in_slices
    def find(texts: pa.Array) -> pa.Array:
        windows = shared.value
        words = hash_words(*text_bytes(texts), FOLDED)
        edges = np.zeros(len(words.hashes) + 1, np.int32)
        pairs = [np.zeros(0, np.int64)]
        for begin, end, item in windows.matches(words):
            np.add.at(edges, begin, 1)
            np.add.at(edges, end, -1)
            text = np.searchsorted(words.starts, begin, "right") - 1
            pairs.append(np.unique(text * len(windows.items) + item))
        hit = np.concatenate(([False], np.cumsum(edges)[:-1] > 0, [False]))
        edge = np.zeros(len(hit), bool)
        edge[words.starts] = True  # a run ends with its text
        begins = np.flatnonzero(hit[1:-1] & (~hit[:-2] | edge[:-2]))
        ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | edge[1:-1])) + 1
        owner = np.searchsorted(words.starts, begins, "right") - 1
        runs = [pa.array(x - words.starts[owner], pa.int64()) for x in (begins, ends)]
        pairs = np.unique(np.concatenate(pairs))
        names = pa.array(np.array(windows.items, object)[pairs % len(windows.items)], pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(words.counts, pa.int64()), _lists(pa.StructArray.from_arrays(runs, ["start", "end"]), owner, len(texts)),
             _lists(names, pairs // len(windows.items), len(texts))], [f.name for f in FOUND])

    return find


def _covered(runs: Column) -> Column:
    """Number of words that a list of runs (start, end) covers, overlaps once."""
    def step(state: Column, run: Column) -> Column:
        start = F.greatest(run["start"], state["end"])
        return F.struct(F.greatest(run["end"], state["end"]).alias("end"),
                        (state["n"] + F.greatest(run["end"] - start, F.lit(0))).alias("n"))

    begin = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(runs), begin, step, lambda state: state["n"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", into: str = "benchmark", window: int = WINDOW_WORDS,
                   block_words: int = BLOCK_WORDS, one_in: int = 20) -> DataFrame:
    """``documents`` with a struct column ``into``: ``n_words``, ``n_hit`` (words inside any occurrence of a benchmark
    window), ``items`` (the items found, as sorted strings) and ``contaminated`` (at least one in ``one_in`` words hit).

    Every row stays, repeated ones too.  A NULL or empty text has no words and is clean.  Items without words match
    nothing; items with equal text are found together; an item without an id counts under the id ''.
    """
    spark = documents.sparkSession
    columns, found = documents.columns, []
    for block in item_blocks(benchmark, item, item_text, block_words):
        if found:  # one index at a time in the memory of a task
            checkpoint_root(spark)
            documents = documents.checkpoint()
        vocabulary = np.unique(block.words)
        index = WindowIndex(block, document_frequency(documents, text, vocabulary), vocabulary, window)
        found.append("_".join([into, str(len(found)), *columns]))
        documents = documents.withColumn(found[-1], occurrences(spark, index)(F.col(text)))
    if not found:
        found.append("_".join([into, *columns]))
        empty = F.struct(F.size(word_hashes(F.col(text))).cast("long").alias("n_words"),
                         F.array().cast("array<struct<start: long, end: long>>").alias("runs"), F.array().cast("array<string>").alias("items"))
        documents = documents.withColumn(found[0], empty)
    runs = F.flatten(F.array(*(F.col(c)["runs"] for c in found)))
    n_words, n_hit = F.col(found[0])["n_words"], _covered(runs)
    result = F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"),
                      F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in found))))).alias("items"))
    documents = documents.withColumn(into, result).drop(*found)
    of = F.col(into)
    return documents.withColumn(into, of.withField("contaminated", (of["n_hit"] > 0) & (one_in * of["n_hit"] >= of["n_words"])))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage of weight, with their own columns."""
    column = "_".join(["benchmark", *documents.columns])
    return benchmark_hits(documents, benchmark, text, into=column).where(~F.col(column)["contaminated"]).drop(column)


def run_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items found and the verdict."""
    rows = benchmark_hits(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                          read_table(spark, tables_dir, "benchmark"))
    of = F.col("benchmark")
    return rows.select("doc_id", of["n_words"].alias("n_words"), of["n_hit"].alias("n_hit"),
                       F.size(of["items"]).cast("long").alias("n_items"),
                       F.sha2(F.array_join(of["items"], ","), 256).alias("items_sha256"), of["contaminated"].alias("contaminated"))
