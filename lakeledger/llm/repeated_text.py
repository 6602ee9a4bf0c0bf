"""Remove every passage of 100 bytes or more that a corpus has already had, byte for byte.

Two equal strings of ``LENGTH`` bytes hold the same shorter strings, and so the same smallest hash of one: their anchor.
Every place where a removable string can start thus belongs to one anchor.  Anchors that occur once are dropped, and the
text around the others is dealt out by anchor, so equal strings meet in one shard however far apart their documents are.

Each shard sorts its suffixes by Larsson-Sadakane refinement: ranks by the first 8 bytes are refined to 16, 32, 64 and
``LENGTH`` bytes by pairing the rank of a suffix with that of the suffix further on.  Suffixes of equal rank share at least
``LENGTH`` bytes, and all but the first in corpus order are removed.  An anchor whose places fill several shards carries
its sorted strings along, and later shards find theirs in them by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeledger.llm.words import MULTIPLIER, _Powers, mixed, slices, text_bytes
from lakeledger.sources.tables import read_table, run_folder

LENGTH = 100
ANCHOR = 32
PLACE_BITS = 28
PASSAGE_BYTES = 1 << 21
#: Passages that a task knows again; a copy of any other is found in its shard.
REMEMBERED_PASSAGES = 250_000
BYTES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on."""
    up, down = _Powers.get(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[:len(data)])))
    return mixed((sums[length:] - sums[:-length]) * down[:max(len(data) - length + 1, 0)])


def anchored_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first place, last place + 1, anchor) of every run of places whose strings have the same anchor."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty
    hashes = string_hashes(data, ANCHOR)
    low = np.uint64((1 << PLACE_BITS) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64) & low
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    places = np.arange(len(least))
    text = np.searchsorted(starts, places, "right") - 1
    places = places[places + LENGTH <= starts[text + 1]]  # no string crosses into the next text
    if not len(places):
        return empty, empty, empty, empty
    text, at = text[places], (least[places] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
    last = np.append(first[1:], len(places)) - 1
    return text[first], places[first] - starts[text[first]], places[last] + 1 - starts[text[first]], hashes[at[first]].view(np.int64)


def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with its place.  One of those that repeat within a batch speaks for the others: they are marked and dealt
    out by their places, so that a frequent anchor costs its shard one row for each batch."""
    for batch in batches:
        done, found = 0, []
        for texts in slices(batch.column(1)):
            text, first, _, anchor = anchored_places(*text_bytes(texts))
            found.append((text + done, first, anchor))
            done += len(texts)
        if not found:
            continue
        text, first, anchor = map(np.concatenate, zip(*found))
        names = batch.column(0).take(pa.array(text))
        _, speakers, of, many = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
        place = names.to_numpy().astype(np.uint64) * np.uint64(MULTIPLIER) + first.astype(np.uint64)
        key = mixed(place).view(np.int64)
        key[speakers] = anchor[speakers]
        yield pa.RecordBatch.from_arrays([pa.array(key), names, pa.array(first), pa.array(many[of] > 1)], ["key", "id", "first", "again"])


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around the wanted anchors of each document; documents come in corpus order.

    A passage that this task has already cut repeats as a whole.  It goes on without its text and isn't dealt out by anchor,
    so thousands of copies don't meet in one shard."""
    seen: set[int] = set()
    for batch in batches:
        parts, held = [], 0
        for name, value, wanted in zip(*batch.columns):
            raw = value.cast(pa.binary()).as_py()
            data = np.frombuffer(raw, np.uint8)
            _, first, last, anchor = anchored_places(data, np.array([0, len(data)]))
            kept = np.isin(first, wanted.values.to_numpy())
            anchor, first, end = anchor[kept], first[kept], last[kept] + LENGTH - 1
            passages: list[bytes | None] = [raw[a:b] for a, b in zip(first, end)]
            spread = mixed(np.uint64(name.as_py() & (1 << 64) - 1) + first.astype(np.uint64) * np.uint64(MULTIPLIER)).view(np.int64)
            for i, (of, passage) in enumerate(zip(anchor.tolist(), passages)):
                if (key := of << 64 | hash(passage) & (1 << 64) - 1) in seen:
                    anchor[i], passages[i] = spread[i], None
                elif len(seen) < REMEMBERED_PASSAGES:
                    seen.add(key)
            parts.append((anchor, np.full(len(first), name.as_py()), first, end, passages))
            held += len(raw)
            if held >= PASSAGE_BYTES:
                yield _passages(parts)
                parts, held = [], 0
        if parts:
            yield _passages(parts)


def _passages(parts: list[tuple]) -> pa.RecordBatch:
    *numbers, texts = zip(*parts)
    return pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(x), pa.int64()) for x in numbers),
                                       pa.array([text for part in texts for text in part], pa.binary())], ["anchor", "id", "first", "last", "passage"])


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Equal for places that share their next LENGTH bytes, and ordered as those strings are.

    The rank of a suffix is the number of smaller ones.  So a group of equal ranks can be split without touching the others,
    and a suffix that stands alone is never sorted again."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(data)]
    rank, group, depth = np.zeros(len(data) + LENGTH, np.uint64), np.arange(len(data)), 8
    while True:
        order = np.argsort(key)
        group, key = group[order], key[order]
        first = np.concatenate(([True], key[1:] != key[:-1]))[:len(key)]
        begins = np.flatnonzero(first)
        sizes = np.diff(np.append(begins, len(key)))
        if depth == 8:
            start = begins
        else:  # a group keeps its rank; what is split off counts the members before it
            old = key[begins] >> np.uint64(32)
            heads = np.concatenate(([True], old[1:] != old[:-1]))[:len(old)]
            start = old.astype(np.int64) + begins - np.repeat(begins[heads], np.diff(np.append(np.flatnonzero(heads), len(old))))
        rank[group] = np.repeat(start, sizes).astype(np.uint64)
        group = group[np.repeat(sizes > 1, sizes)]
        if depth == LENGTH or not len(group):
            return rank[:len(data)]
        step = min(depth, LENGTH - depth)
        key = rank[group] << np.uint64(32) | rank[group + step]
        depth += step


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of bytes that an earlier passage has; passages come sorted by anchor and corpus order."""
    carried, known, whole = None, np.zeros(0, np.uint64), set()
    for batch in batches:
        whole_copies = batch.filter(batch.column(4).is_null())
        yield pa.RecordBatch.from_arrays(whole_copies.columns[1:4], ["id", "start", "end"])
        batch = batch.filter(batch.column(4).is_valid())
        if not len(batch):
            continue
        anchors, names, firsts = (batch.column(i).to_numpy() for i in range(3))
        passages = batch.column(4).to_pylist()
        if anchors[0] != carried:
            known, whole = np.zeros(0, np.uint64), set()
        rows, starts, ends, fresh = [], [], [], []
        for i, (anchor, passage) in enumerate(zip(anchors.tolist(), passages)):
            if (key := (anchor, hashlib.blake2b(passage, digest_size=16).digest())) in whole:  # an exact copy needs no sorting
                rows.append(i), starts.append(0), ends.append(len(passage))
            else:
                whole.add(key), fresh.append(i)
        if fresh:
            data = np.frombuffer(b"".join(passages[i] for i in fresh), np.uint8)
            begins = np.concatenate(([0], np.cumsum([len(passages[i]) for i in fresh])))
            owner = np.repeat(np.arange(len(fresh)), np.diff(begins))
            places = np.flatnonzero(np.arange(len(data)) + LENGTH <= begins[owner + 1])
            ranks, strings = suffix_ranks(data)[places], string_hashes(data, LENGTH)[places]
            repeated = np.ones(len(places), bool)
            repeated[np.unique(ranks, return_index=True)[1]] = False
            if len(known):
                repeated |= known[np.minimum(np.searchsorted(known, strings), len(known) - 1)] == strings
            of = anchors[np.array(fresh)][owner[places]]
            same = of == anchors[-1]
            known = np.union1d(known, strings[same]) if anchors[-1] == carried else np.unique(strings[same])
            hit, of = places[repeated], owner[places[repeated]]
            first = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(of) > 0)))[:len(hit)])
            last = np.append(first[1:], len(hit))[:len(first)] - 1
            rows += np.array(fresh)[of[first]].tolist()
            starts += (hit[first] - begins[of[first]]).tolist()
            ends += (hit[last] + LENGTH - begins[of[first]]).tolist()
        carried, whole = anchors[-1], {key for key in whole if key[0] == anchors[-1]}
        rows = np.array(rows, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names[rows]), pa.array(firsts[rows] + np.array(starts, np.int64)),
                                          pa.array(firsts[rows] + np.array(ends, np.int64))], ["id", "start", "end"])


KEPT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                   StructField("kept", StringType())])


@F.arrow_udf(KEPT)
def kept_text(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text, as a digest, without the bytes of its runs."""
    results = []
    for text, run in zip(texts, runs):
        raw, kept, at, spans = text.cast(pa.binary()).as_py() or b"", hashlib.sha256(), 0, 0
        end = -1
        for start, stop in sorted((r["start"], r["end"]) for r in run.as_py() or ()):
            if start > end:
                spans += 1
                kept.update(raw[max(end, 0):start])
                at += start - max(end, 0)
            end = max(end, stop)
        kept.update(raw[max(end, 0):])
        at += len(raw) - max(end, 0)
        results.append({"n_bytes": len(raw), "n_removed": len(raw) - at, "n_spans": spans, "kept": kept.hexdigest()})
    return pa.array(results, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string())]))


def repeated_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, runs) of every document that is the first with its text; runs (start, end) of bytes to remove may overlap.

    A text of ``LENGTH`` bytes or more that an earlier document has goes whole, so such documents are neither cut into
    passages nor listed here.  Shorter texts aren't listed either."""
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "repeated-text")
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    rows.groupBy(F.sha2("text", 256)).agg(F.min("id").alias("id")).select("id").write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    found = rows.mapInArrow(find_anchors, "key long, id long, first long, again boolean")
    repeated = found.selectExpr("id", "first", "again or count(*) over (partition by key) > 1 as repeated").where("repeated")
    wanted = repeated.groupBy("id").agg(F.collect_list("first").alias("wanted")).join(firsts, "id")
    passages = rows.join(wanted.hint("merge"), "id").select("id", "text", "wanted").sortWithinPartitions("id").mapInArrow(
        cut_passages, "anchor long, id long, first long, last long, passage binary")
    shards = passages.repartition("anchor").sortWithinPartitions("anchor", "id", "first")
    shards.mapInArrow(find_repeats, "id long, start long, end long").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs").groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    return firsts.join(runs, "id", "left").select("id", F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)).alias("runs"))


def without_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every document.

    Corpus order is that of the ids, which must be distinct integers.  A NULL text is empty; texts under ``LENGTH`` bytes
    stay as they are.
    """
    runs = repeated_runs(documents, doc_id, text)
    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).join(runs.hint("merge"), "id", "left")
    size = F.octet_length("text").cast("long")
    whole = F.when(size >= LENGTH, F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
    kept = rows.select(F.col("id").alias("doc_id"), kept_text("text", F.coalesce("runs", whole)).alias("k"))
    return kept.select("doc_id", "k.n_bytes", "k.n_removed", "k.n_spans", F.col("k.kept").alias("kept_sha256"))


def run_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left after removing repeated passages."""
    return without_repeats(read_table(spark, tables_dir, "documents"))
