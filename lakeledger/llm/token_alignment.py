"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Wherever tokens of both tokenizers end at the same byte, the text can be cut, and the tokens between two cuts form a group.
A chunk of a text knows only part of this: a *fragment* has an open prefix before its first cut, closed groups, and an open
suffix after its last cut.  Two neighbouring fragments compose by joining the suffix of the first with the prefix of the
second, and since this is associative, any tree of compositions gives the groups of the whole text.  So a very long text is
cut into byte ranges that separate tasks encode, and their fragments are composed level by level.

Neither tokenizer joins text across a single space between other characters.  So each stretch between such spaces is encoded
once and remembered by its Python worker.  If that isn't true of the given tokenizers, they get whole texts instead.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.tallies import Head, summed, tally, with_rare
from lakeledger.llm.words import slices, text_bytes
from lakeledger.sources.tables import read_table, run_folder

CHUNK_BYTES = 1 << 16
#: Fragments of one text that a task composes at a time.
FAN_IN = 16
REMEMBERED = 400_000
#: Tokens handled at once, and bits of a token id in a pair.
TOKENS_AT_ONCE, ID_BITS = 1 << 18, 24
CUT = re.compile(r"(?<=\S) (?=\S)")
FRAGMENT = "a binary, b binary, a_sizes binary, b_sizes binary"
IDS = np.dtype("<u4")
#: Marks the last token of a group.
LAST = np.uint32(1 << 31)


class Fragment(NamedTuple):
    """Token ids of both tokenizers, and how many of them each segment has: open prefix, closed groups, open suffix."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


def fragment(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """Segments of neighbouring tokens, given the byte at which each ends."""
    at = np.searchsorted(b_ends, a_ends)
    both = at < len(b_ends)
    both[both] = b_ends[at[both]] == a_ends[both]
    sizes = [np.diff(cuts, prepend=0, append=len(ids)).astype(IDS) for cuts, ids in ((np.flatnonzero(both) + 1, a), (at[both] + 1, b))]
    return Fragment(a, b, *sizes)


def compose(parts: list[Fragment]) -> Fragment:
    """One fragment of neighbouring ones: each open suffix and the open prefix after it become one segment."""
    counts = np.array([len(part.a_sizes) for part in parts])
    joins = np.cumsum(counts)[:-1]
    starts = np.delete(np.arange(counts.sum()), joins)
    a, b, a_sizes, b_sizes = map(np.concatenate, zip(*parts))
    return Fragment(a, b, np.add.reduceat(a_sizes, starts).astype(IDS), np.add.reduceat(b_sizes, starts).astype(IDS))


def closed(whole: Fragment | None) -> tuple[bytes, bytes]:
    """Ids of a whole text with the last of each group marked: its start and end are cuts, so nothing is open."""
    if whole is None:
        return b"", b""
    sides = []
    for ids, sizes in ((whole.a, whole.a_sizes), (whole.b, whole.b_sizes)):
        ids = ids.copy()
        ids[np.cumsum(sizes[sizes > 0]) - 1] |= LAST
        sides.append(ids.tobytes())
    return tuple(sides)


def byte_of_character() -> dict[str, int]:
    """The printable stand-in of every byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentencepiece one (B) that both see each text with a space before it."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        stand_ins = byte_of_character()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(stand_ins[c] for c in entry) if all(c in stand_ins for c in entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        splitter = json.loads(self.a.to_str())
        self.apart = (splitter["normalizer"] is None and splitter["pre_tokenizer"]["type"] == "ByteLevel"
                      and splitter["pre_tokenizer"].get("use_regex", True) and self.encoded(["a"])[0] is not None
                      and not any("▁" in piece.lstrip("▁") for piece in pieces))
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encoded(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of both tokenizers for each text, or None where either changes the text."""
        spaced = [" " + text for text in texts]
        results = []
        for text, a, b in zip(spaced, self.a.encode_batch_fast(spaced, add_special_tokens=False), self.b.encode(texts, num_threads=1)):
            a, raw = a.ids, text.encode()
            same = b"".join([self.a_bytes[i] for i in a]) == raw == b"".join([self.b_bytes[i] for i in b])
            results.append((np.array(a, IDS).tobytes(), np.array(b, IDS).tobytes()) if same else None)
        return results

    def stretches(self, text: str) -> list[str]:
        return CUT.split(text) if self.apart else [text]

    def learn(self, texts: list[list[str]]) -> None:
        """Remember all stretches of ``texts``, and forget others when there are too many."""
        wanted = set().union(*texts)
        fresh = list(wanted.difference(self.known))
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
            fresh = list(wanted)
        self.known.update(zip(fresh, self.encoded(fresh)))

    def tokens(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of learned stretches and the bytes at which they end, or None if a tokenizer changes the text."""
        found = [self.known[stretch] for stretch in stretches]
        if None in found:
            return None
        a, b = (np.frombuffer(b"".join(ids), IDS) for ids in zip(*found))
        return a, b, np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])


_pairs: dict[tuple[str, str], TokenizerPair] = {}


def pair_of(paths: tuple[str, str]) -> TokenizerPair:
    """The tokenizers with all they remember, kept from task to task of a Python worker."""
    if paths not in _pairs:
        _pairs[paths] = TokenizerPair(*paths)
    return _pairs[paths]


def chunk_borders(ends: np.ndarray, size: int) -> list[int]:
    """Borders of byte ranges of about ``size``.  A stretch holds at most one border, so it is encoded at most twice."""
    borders = np.arange(size, ends[-1], size)
    return [0, *borders[np.unique(np.searchsorted(ends, borders), return_index=True)[1]].tolist(), int(ends[-1])]


def align(documents: DataFrame, tokenizers: tuple[str, str], doc_id: str = "doc_id", text: str = "text",
          chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, row, a, b) of every document: token ids of both tokenizers as little-endian 32-bit integers, whose highest bit
    marks the last token of a group.  :func:`groups` unpacks them.

    ``tokenizers`` names a tokenizers file and a sentencepiece model, readable by all executors.  A NULL or empty text, and
    one that a tokenizer changes, has no tokens.  Repeated rows all stay; ``row`` tells them apart.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "alignment")
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(tokenizers)
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                texts = [pair.stretches(text) if text else [] for text in part.to_pylist()]
                pair.learn(texts)
                found = [pair.tokens(stretches) if stretches else None for stretches in texts]
                columns = [pa.array(side, pa.binary()) for side in zip(*(closed(tokens and fragment(*tokens)) for tokens in found))]
                same = [batch[name].slice(done, len(part)) for name in ("doc_id", "row")]
                yield pa.RecordBatch.from_arrays([*same, *columns], ["doc_id", "row", "a", "b"])
                done += len(part)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(tokenizers)
        for batch in batches:
            for doc, row, text in zip(batch["doc_id"], batch["row"].to_pylist(), batch["text"]):
                stretches = pair.stretches(text.as_py())
                ends = np.cumsum([len(stretch.encode()) + 1 for stretch in stretches])
                borders = chunk_borders(ends, chunk_bytes)
                for chunk, (after, upto) in enumerate(zip(borders, borders[1:])):
                    first, last = np.searchsorted(ends, after, "right"), np.searchsorted(ends, upto)
                    before = int(ends[first - 1]) if first else 0
                    fields = {"row": row, "chunk": chunk, "after": after - before, "upto": upto - before, "part": " ".join(stretches[first:last + 1])}
                    yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], doc.type), *(pa.array([v]) for v in fields.values())],
                                                     ["doc_id", *fields])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pair_of(tokenizers)
        for batch in batches:
            for i, (text, after, upto) in enumerate(zip(*(batch[name].to_pylist() for name in ("part", "after", "upto")))):
                stretches = pair.stretches(text)
                pair.learn([stretches])
                tokens = pair.tokens(stretches)
                found = [None] * 4
                if tokens:
                    a, b, a_ends, b_ends = tokens
                    in_a, in_b = ((ends > after) & (ends <= upto) for ends in (a_ends, b_ends))
                    found = [x.tobytes() for x in fragment(a[in_a], b[in_b], a_ends[in_a], b_ends[in_b])]
                same = [batch[name].slice(i, 1) for name in ("doc_id", "row", "chunk")]
                yield pa.RecordBatch.from_arrays([*same, *(pa.array([x], pa.binary()) for x in found)], ["doc_id", "row", "chunk", *Fragment._fields])

    def composed(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        parts = [Fragment(*(np.frombuffer(x, IDS) for x in part)) for part in zip(*(table[name].to_pylist() for name in Fragment._fields))
                 if None not in part]
        made = [x.tobytes() for x in compose(parts)] if len(parts) == len(table) else [None] * 4
        first = table.slice(0, 1)
        return pa.table([first["doc_id"], first["row"], pa.array([first["chunk"][0].as_py() // FAN_IN]), *(pa.array([x], pa.binary()) for x in made)],
                        names=["doc_id", "row", "chunk", *Fragment._fields])

    key = f"doc_id {documents.schema[doc_id].dataType.simpleString()}, row long"
    rows.where(size <= chunk_bytes).mapInArrow(whole, f"{key}, a binary, b binary").write.option("compression", "zstd").parquet(f"{folder}/short")
    rows.where(size > chunk_bytes).mapInArrow(ranges, f"{key}, chunk long, after long, upto long, part string").write.parquet(f"{folder}/ranges")
    ranged = spark.read.parquet(f"{folder}/ranges")
    parts = ranged.repartition("row", "chunk").mapInArrow(pieces, f"{key}, chunk long, {FRAGMENT}")
    last = ranged.agg(F.max("chunk")).first()[0] or 0
    while True:
        level = parts.groupBy("row", F.floor(F.col("chunk") / FAN_IN).alias("node"))
        parts, last = level.applyInArrow(composed, f"{key}, chunk long, {FRAGMENT}"), last // FAN_IN
        if not last:
            break

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(zip(*(batch[name] for name in Fragment._fields))):
                whole = Fragment(*(np.frombuffer(x.as_buffer(), IDS) for x in text)) if text[0].is_valid else None
                sides = [pa.array([side], pa.binary()) for side in closed(whole)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), batch["row"].slice(i, 1), *sides], ["doc_id", "row", "a", "b"])

    parts.select("doc_id", "row", *Fragment._fields).mapInArrow(finished, f"{key}, a binary, b binary").write.parquet(f"{folder}/long")
    return spark.read.parquet(f"{folder}/short", f"{folder}/long")


def portions(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Fragment, np.ndarray]]:
    """Neighbouring documents of a batch put together, about TOKENS_AT_ONCE tokens, and the number of groups of each."""
    tokens = np.cumsum(sum(pc.binary_length(batch[side]).to_numpy(zero_copy_only=False).astype(np.int64) for side in "ab")) // IDS.itemsize
    first = 0
    while first < len(batch):
        before = tokens[first - 1] if first else 0
        last = min(max(int(np.searchsorted(tokens, before + TOKENS_AT_ONCE, "right")), first + 1), first + (1 << (64 - 2 * ID_BITS)))
        ids, sizes = [], []
        for side in "ab":
            marked, starts = text_bytes(batch[side].slice(first, last - first))
            marked = marked.view(IDS)
            ends = np.flatnonzero(marked & LAST) + 1
            ids.append(marked & ~LAST)
            sizes.append(np.diff(ends, prepend=0))
        yield first, last, Fragment(*ids, *sizes), np.diff(np.searchsorted(ends, starts // IDS.itemsize, "right"))
        first = last


def linked_pairs(found: Fragment, n_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All different pairs of ids linked in each document, ascending: pair, document and number of links."""
    a_sizes, b_sizes = found.a_sizes, found.b_sizes
    links = a_sizes * b_sizes
    group = np.repeat(np.arange(len(links)), links)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    a = found.a[(np.cumsum(a_sizes) - a_sizes)[group] + inside // b_sizes[group]].astype(np.uint64)
    b = found.b[(np.cumsum(b_sizes) - b_sizes)[group] + inside % b_sizes[group]].astype(np.uint64)
    document = np.repeat(np.arange(len(n_groups)), n_groups)[group].astype(np.uint64)
    bits = np.uint64(64 - 2 * ID_BITS)
    packed = np.sort((a << np.uint64(ID_BITS) | b) << bits | document)
    firsts = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
    times = np.diff(firsts, append=len(packed))
    return (packed[firsts] >> bits).view(np.int64), (packed[firsts] & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64), times


def pair_counts(alignments: DataFrame) -> DataFrame:
    """(key, count, best): in how many documents each pair of ids is linked, and if no pair with its A id is in more.

    ``key`` is the A id times 2**24 plus the B id.
    """
    def pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, _, found, n_groups in portions(batch):
            keys, _, _ = linked_pairs(found, n_groups)
            yield summed(keys, np.ones(len(keys), np.int64))

    spark, folder = alignments.sparkSession, run_folder(alignments.sparkSession, "pair-counts")
    tally(alignments.select("a", "b"), pairs).write.parquet(folder)
    counts = spark.read.parquet(folder)
    a = F.shiftright("key", ID_BITS)
    most = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))  # at most one row for each id of A's vocabulary
    return counts.join(F.broadcast(most), a == most["a"]).select("key", "count", (F.col("count") == F.col("most")).alias("best"))


def group_texts(found: Fragment, n_groups: np.ndarray) -> list[bytes]:
    """The groups of each document as text: ``a1,a2|b1;a3|b2,b3``, in order."""
    a_sizes, b_sizes = found.a_sizes, found.b_sizes
    after = np.cumsum(a_sizes + b_sizes)
    ids = np.zeros(len(found.a) + len(found.b), np.int64)
    of_a = np.repeat(np.tile([True, False], len(a_sizes)), np.stack([a_sizes, b_sizes], 1).ravel())
    ids[of_a], ids[~of_a] = found.a, found.b
    digits = np.zeros((len(ids), 9), np.uint8)
    digits[:, 8] = ord(",")
    digits[after - b_sizes - 1, 8], digits[after - 1, 8] = ord("|"), ord(";")
    for place in range(8):
        power = 10 ** (7 - place)
        digits[:, place] = np.where((ids >= power) | (power == 1), ids // power % 10 + 48, 0)
    ends = np.concatenate(([0], np.cumsum(np.count_nonzero(digits, axis=1))))
    text = digits.ravel()[digits.ravel() > 0].tobytes()
    bounds = ends[np.concatenate(([0], after))[np.concatenate(([0], np.cumsum(n_groups)))]]
    return [text[start:end - 1] if end > start else b"" for start, end in zip(bounds, bounds[1:])]


def alignment_summary(alignments: DataFrame, counts: DataFrame) -> DataFrame:
    """For each document its tokens, groups and links, how many links are the best of their A id, the sum of the links' counts,
    and a checksum of the groups ('' without tokens)."""
    spark, folder = alignments.sparkSession, run_folder(alignments.sparkSession, "alignment-summary")
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    head = spark.sparkContext.broadcast(Head(counts, ["count", "best"]))
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, n_groups in portions(batch):
                pairs, document, times = linked_pairs(found, n_groups)
                at, common = head.value.find(pairs)
                count, best = (np.where(common, head.value.values[name][at] if len(head.value.keys) else 0, 0) for name in ("count", "best"))
                total = lambda values: np.bincount(document, values, last - first).astype(np.int64)
                n_a, n_b = (np.array([len(x.as_py()) // IDS.itemsize for x in batch[name].slice(first, last - first)], np.int64) for name in "ab")
                columns = [n_a, n_b, n_groups, total(times), total(times * best), total(times * count)]
                order = np.flatnonzero(~common)[np.argsort(document[~common], kind="stable")]
                bounds = np.searchsorted(document[order], np.arange(last - first + 1))
                rare = pa.StructArray.from_arrays([pa.array(pairs[order]), pa.array(times[order])], ["key", "times"])
                sums = [hashlib.sha256(text).hexdigest() if text else "" for text in group_texts(found, n_groups)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), batch["row"].slice(first, last - first), *map(pa.array, columns), pa.array(sums, pa.string()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rare)], ["doc_id", "row", *names, "groups_sha256", "rare"])

    shape = ", ".join([f"doc_id {alignments.schema['doc_id'].dataType.simpleString()}, row long", *(f"{name} long" for name in names),
                       "groups_sha256 string, rare array<struct<key: long, times: long>>"])
    alignments.mapInArrow(summaries, shape).write.parquet(f"{folder}/partly")
    times = F.col("times")
    rows = with_rare(spark.read.parquet(f"{folder}/partly"), counts, {
        "rare_best": F.sum(F.when(F.col("best"), times).otherwise(0)), "rare_sum": F.sum(times * F.col("count"))})
    added = {"n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))}
    return rows.withColumns(added).select("doc_id", *names, "groups_sha256")


def groups(alignments: DataFrame) -> DataFrame:
    """(doc_id, group, a, b) for each group in order: its number from 0 and its token ids in both tokenizers."""
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found, n_groups in portions(batch):
                bounds = [np.concatenate(([0], np.cumsum(sizes))).astype(np.int32) for sizes in (found.a_sizes, found.b_sizes)]
                lists = [pa.ListArray.from_arrays(ends, ids.astype(np.int32)) for ends, ids in zip(bounds, (found.a, found.b))]
                document = np.repeat(np.arange(first, last), n_groups)
                number = np.arange(len(document)) - np.repeat(np.cumsum(n_groups) - n_groups, n_groups)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(document)), pa.array(number), *lists], ["doc_id", "group", "a", "b"])

    kind = alignments.schema["doc_id"].dataType.simpleString()
    return alignments.select("doc_id", "a", "b").mapInArrow(unpacked, f"doc_id {kind}, group long, a array<int>, b array<int>")


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents between a byte-level and a sentencepiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    alignments = align(read_table(spark, tables_dir, "documents"), (f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    return alignment_summary(alignments, pair_counts(alignments))
