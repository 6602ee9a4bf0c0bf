"""Scores of texts by a word model that learns from the whole corpus.

Every training text counts: first its words are counted, then a log-bilinear model (``log_bilinear``) learns which word comes
next.  The most frequent words and the end of a text are classes of their own, and all other words share one class, within
which a word has its share of occurrences.  So the probabilities of all words, and of not knowing a word, add up to one.

Spark tasks train copies of the model on their texts.  After each of ``ROUNDS`` portions of the corpus the copies are averaged,
weighted by their tokens.  Words travel as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import log_bilinear
from lakeledger.llm.tallies import Head, summed, tally, with_rare
from lakeledger.llm.words import WHITE_SPACE, byte_table, hash_words, slices, text_bytes
from lakeledger.sources.tables import read_table, run_folder

LOWERED = byte_table(~np.isin(np.arange(256), list(WHITE_SPACE)), fold_case=True)
#: Stands for the end of a text among the hashes of words.
END = np.int64(0)
CLASSES, ROUNDS = 1024, 4
#: Values of the model that are averaged together.
BLOCK = 64


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, an END after each text, and where each text starts."""
    words = hash_words(*text_bytes(texts), LOWERED)
    return np.insert(words.hashes.view(np.int64), words.starts[1:], END), words.starts + np.arange(len(words.starts))


def word_counts(texts: DataFrame) -> DataFrame:
    """(key, count) of all tokens in the column ``text``."""
    def counted(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in slices(batch["text"]):
            tokens, _ = tokens_of(part)
            yield summed(tokens, np.ones(len(tokens), np.int64))

    return tally(texts.select("text"), counted)


class Vocabulary:
    """The counts of frequent words, and the class of each: 0 for all words without a class of their own."""

    def __init__(self, counts: DataFrame, classes: int):
        totals = counts.agg(F.sum("count"), F.count("*"), F.sum((F.col("count") == 1).cast("long"))).first()
        self.tokens, self.words, self.once = (value or 0 for value in totals)
        self.head = Head(counts, ["count"])
        count = self.head.values["count"]
        ranked = np.lexsort((self.head.keys, -count))[:classes - 1]
        self.classes = np.zeros(len(count) + 1, np.uint16)
        self.classes[ranked] = np.arange(1, len(ranked) + 1)
        self.log_next, self.log = np.append(np.log10(count + 1), 0), np.append(np.log10(count), 0)
        own = np.concatenate(([self.tokens - count[ranked].sum()], count[ranked], np.zeros(classes - 1 - len(ranked))))
        self.others = int(own[0])
        self.shares = (own + 1) / (own + 1).sum()
        self.end = int(self.classes[self.find(np.array([END]))[0]])
        #: Chance that a word of the shared class is new: the share of words seen once among its occurrences.
        self.new = (self.once + 1) / (self.others + self.once + 2)

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token in the head; one past the end for any other."""
        at, common = self.head.find(tokens)
        return np.where(common, at, len(self.head.keys))


def encoded(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For each row (doc_id, held_out, text): the classes of its tokens and sums over its frequent words; the others in ``rare``.

    ``known`` counts frequent tokens and ``base`` sums log10(count + 1) over them.  ``shared`` counts those that share a class and
    ``inner`` sums log10(count) over them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    sums = ("known", "base", "shared", "inner")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                tokens, starts = tokens_of(part)
                at = words.find(tokens)
                classes, common = words.classes[at], at < len(words.head.keys)
                total = lambda values: np.add.reduceat(values, starts[:-1], dtype=float)
                rare = np.flatnonzero(~common)
                single = pa.StructArray.from_arrays([pa.array(tokens[rare]), pa.array(np.ones(len(rare), np.int64))], ["key", "times"])
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, starts), pa.int32()), single)
                raw = classes.astype("<u2").tobytes()
                own = pa.array([raw[2 * a:2 * b] for a, b in zip(starts, starts[1:])], pa.binary())
                shares = (classes == 0) & common
                columns = [total(common), total(words.log_next[at]), total(shares), total(np.where(shares, words.log[at], 0))]
                same = [batch[name].slice(done, len(part)) for name in ("doc_id", "held_out")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.diff(starts)), own, *map(pa.array, columns), listed],
                                                 ["doc_id", "held_out", "n_tokens", "classes", *sums, "rare"])
                done += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.mapInArrow(encode, f"doc_id {kind}, held_out boolean, n_tokens long, classes binary, "
                                        + ", ".join(f"{name} double" for name in sums) + ", rare array<struct<key: long, times: long>>")
    return rows.withColumn("row", F.monotonically_increasing_id())


def classes_of(column: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Classes, contexts and starts of neighbouring texts, some at a time."""
    for part in slices(column):
        raw, starts = text_bytes(part)
        classes, starts = raw.view("<u2").astype(np.int64), starts // 2
        yield classes, log_bilinear.contexts(classes, starts, end), starts


def trained(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> log_bilinear.Model:
    """Learn from the ``classes`` of all rows; each row belongs to one round."""
    context = texts.sparkSession.sparkContext
    words = context.broadcast((vocabulary.shares, vocabulary.end))
    model = log_bilinear.untrained(vocabulary.shares).flat()
    state = np.concatenate([model, np.zeros_like(model)])  # the model and the summed squares of its gradients
    for number in range(rounds):
        start = context.broadcast(state)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            shares, end = words.value
            values, squares = np.split(start.value.copy(), 2)
            own, scale = log_bilinear.Model.of(values), log_bilinear.Model.of(squares)
            rng, seen = np.random.default_rng((number, TaskContext.get().partitionId())), 0
            for batch in batches:
                for classes, before, _ in classes_of(batch["classes"], end):
                    log_bilinear.train(own, classes, before, shares, [*scale.before, scale.after, scale.bias], rng)
                    seen += len(classes)
            if seen:
                blocks = pa.array(np.concatenate([own.flat(), scale.flat()]).astype(np.float32))
                bounds = np.append(np.arange(0, len(blocks), BLOCK), len(blocks)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(bounds) - 1)), pa.array(np.full(len(bounds) - 1, seen)),
                                                  pa.ListArray.from_arrays(bounds, blocks)], ["block", "seen", "value"])

        def average(copies: pa.Table) -> pa.Table:
            copies = copies.combine_chunks()
            seen = copies["seen"].to_numpy()
            values = copies["value"].combine_chunks().flatten().to_numpy().reshape(len(seen), -1)
            return pa.table({"block": copies["block"][:1], "value": pa.array([(seen / seen.sum()) @ values], pa.list_(pa.float32()))})

        portion = texts.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == number).select("classes")
        copies = portion.mapInArrow(learn, "block long, seen long, value array<float>")
        means = copies.groupBy("block").applyInArrow(average, "block long, value array<float>").toArrow().sort_by("block")
        if len(means):  # as many blocks as the model has, however large the corpus
            state = means["value"].combine_chunks().flatten().to_numpy()
    return log_bilinear.Model.of(np.split(state, 2)[0])


def score_texts(documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", classes: int = CLASSES) -> DataFrame:
    """Score every text by a model that learns from the rows where ``held_out`` isn't true.

    Words are separated by ASCII white space, with A-Z lower-cased, and each text has an end, which counts as a token.  The
    columns are doc_id, held_out, n_tokens, n_known (tokens that the training texts have), train_tokens, and two log10
    probabilities of the text: ``base_score`` by word frequency alone, add-one smoothed, and ``score`` by the model.

    A NULL or empty text is just an end.  Repeated rows all stay.  Without training texts no word is known, all classes are
    equally likely, and train_tokens is 0.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "language-model")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    word_counts(rows.where(~F.col("held_out"))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    vocabulary = Vocabulary(counts, classes)
    encoded(rows, vocabulary).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    model = spark.sparkContext.broadcast(trained(texts.where(~F.col("held_out")), vocabulary))
    end = vocabulary.end

    @F.arrow_udf("double")
    def log10_of_classes(column: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for known, before, starts in classes_of(column, end):
            sums.append(np.add.reduceat(log_bilinear.log_probabilities(model.value, known, before), starts[:-1], dtype=float) / math.log(10))
        return pa.array(np.concatenate(sums))

    count = F.col("count")
    rare = {"rare_known": F.count("count"), "rare_base": F.sum(F.log10(count + 1)), "rare_inner": F.sum(F.log10(count)),
            "rare_new": F.count_if(count.isNull())}
    rows = with_rare(texts.withColumn("by_class", log10_of_classes("classes")).drop("classes"), counts, rare).fillna(0, list(rare))
    known_word = math.log10((1 - vocabulary.new) / max(vocabulary.others, 1))
    base = F.col("base") + F.col("rare_base") - F.col("n_tokens") * math.log10(vocabulary.tokens + vocabulary.words + 1)
    inside = (F.col("inner") + F.col("rare_inner") + (F.col("shared") + F.col("rare_known")) * known_word
              + F.col("rare_new") * math.log10(vocabulary.new))
    return rows.select("doc_id", "held_out", "n_tokens", (F.col("known") + F.col("rare_known")).cast("long").alias("n_known"),
                       F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                       (F.col("by_class") + inside).alias("score"))


def run_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; the model doesn't see a seventh of them, chosen by their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
