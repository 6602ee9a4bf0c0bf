"""Token ids as fixed-width bit-packed blocks, in document order.

A token store is a folder of Parquet files with one row for each block of documents: the documents' ids, how many tokens
each has, and all their token ids packed in as many bits as the vocabulary needs (16 for 49,408 ids).  Fixed width makes
the position of any token known, so a reader unpacks a whole block at once with numpy, or only the bytes of one document.
Parquet carries the bytes, so the store lives wherever Spark can write, and its statistics find the block of a document.

If the tokenizer drops white space and case, a task encodes each word once.  It forgets the words at its end, because its
Python worker lives on through other jobs and would hold their memory; only the tokenizer stays there.
Texts are split and their words looked up many texts at a time.  The new words are encoded together, as one text that is cut at
the tokens that end a word.  Punctuation after a word is encoded apart, so that a word is new only once whatever marks follow it.
Any other tokenizer gets whole texts.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.words import slices, text_bytes
from lakeledger.sources.tables import read_table, run_folder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

END_ID = 1
BLOCK_TOKENS = 1 << 20
REMEMBERED_WORDS = 1_000_000
JOINED_WORDS = 512
SLICE_BYTES = 1 << 22
BLOCKS = "part int, block int, doc_ids array<bigint>, lengths array<int>, bits int, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    columns = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(columns.ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first``, reading only the bytes that hold them."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", count, 2 * first).astype(np.uint32)
    begin, end = first * bits, (first + count) * bits
    raw = np.frombuffer(packed, np.uint8, (end + 7) // 8 - begin // 8, begin // 8)
    held = np.unpackbits(raw, bitorder="little")[begin % 8:begin % 8 + count * bits].reshape(count, bits)
    return np.packbits(np.pad(held, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Token ids of texts, word by word if the tokenizer never joins text across white space, such as a BPE with word ends.

    Capitals A-Z must not matter to it either.  Punctuation that ends a word must be apart from its letters.  A text with the
    start of a special token's string goes whole.
    """

    special = "<|"

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.bits = int(self.tokenizer.get_vocab_size() - 1).bit_length()
        self.letters = {chr(i): chr(i) in string.ascii_lowercase for i in range(128)}
        self.forget()
        whole, apart = self.encoded([f"Ab cd{string.punctuation}\n\tab 1"]), self.encoded(["ab", "cd", string.punctuation, "ab", "1"])
        settings = self.tokenizer.to_str()
        self.by_word = b"".join(whole) == b"".join(apart) and '"behavior":"Removed"' in settings
        suffix = json.loads(settings)["model"].get("end_of_word_suffix")
        self.is_last = np.zeros(1 << self.bits, bool)
        self.is_last[[i for entry, i in self.tokenizer.get_vocab().items() if suffix and entry.endswith(suffix)]] = True
        self.for_ascii = without_clean_up(self.tokenizer)

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())  # letters or marks of words
        self.known_ids = pa.array([], pa.large_binary())

    def encoded(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def after_letters(self, words: pa.Array) -> pa.Array:
        """What follows the letters that a word starts with.

        Letters are what the tokenizer takes for letters after its own clean-up: they make one word, apart from marks after it.
        """
        for c in set("".join(joined(words.filter(pc.invert(pc.string_is_ascii(words)))))).difference(self.letters):
            letters, mark, both = self.encoded([c + c, ".", c + c + "."])
            self.letters[c] = both == letters + mark and np.count_nonzero(self.is_last[np.frombuffer(letters, "<u4")]) == 1
        return pc.utf8_ltrim(words, characters="".join(c for c, is_letter in self.letters.items() if is_letter))

    def learn(self, new: pa.Array) -> None:
        """Remember the ids of ``new`` letters and marks."""
        only_letters = pc.equal(self.after_letters(new), "")
        is_ascii = pc.string_is_ascii(new)
        others = [new.filter(pc.invert(only_letters))]
        for chosen, tokenizer in ((pc.and_(only_letters, is_ascii), self.for_ascii), (pc.and_not(only_letters, is_ascii), self.tokenizer)):
            words = new.filter(chosen)
            ids = np.frombuffer(b"".join(self.encoded([text], tokenizer)[0] for text in joined(words)), "<u4")
            ends = np.flatnonzero(self.is_last[ids]) + 1
            if len(ends) == len(words):
                offsets = 4 * np.concatenate(([0], ends)).astype(np.int64)
                self.remember(words, pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]))
            else:  # no token tells that a word ends
                others.append(words)
        alone = pa.concat_arrays(others)
        parts = (alone[at:at + JOINED_WORDS].to_pylist() for at in range(0, len(alone), JOINED_WORDS))
        self.remember(alone, pa.array(chain.from_iterable(map(self.encoded, parts)), pa.large_binary()))

    def remember(self, words: pa.Array, ids: pa.Array) -> None:
        self.known, self.known_ids = pa.concat_arrays([self.known, words]), pa.concat_arrays([self.known_ids, ids])

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each word, as bytes.  When too many are remembered, all others are forgotten."""
        marks = self.after_letters(words)
        apart = pc.and_(pc.not_equal(marks, words), pc.equal(pc.ascii_ltrim(marks, characters=string.punctuation), ""))
        letters = pc.if_else(apart, pc.ascii_rtrim(words, characters=string.punctuation), words)
        pieces = pa.concat_arrays([letters, pc.if_else(apart, marks, "")])
        new = pieces.filter(pc.and_not(pc.not_equal(pieces, ""), pc.is_in(pieces, self.known)))
        if len(new):
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
                new = pieces.filter(pc.not_equal(pieces, ""))
            self.learn(new.unique())
        ids = self.known_ids.take(pc.index_in(pieces, self.known)).fill_null(b"")
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", pa.large_binary()))

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a NULL text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring(texts, self.special) if self.by_word else pa.repeat(True, len(texts))
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(whole, "", texts)))
        words = split.flatten().dictionary_encode()
        ids, starts = text_bytes(self.ids_of(words.dictionary).take(words.indices))
        ends = starts[np.cumsum(pc.list_value_length(split))]
        for text, is_whole, start, end in zip(texts, whole.to_pylist(), [0, *ends], ends):
            yield np.frombuffer(self.encoded([text.as_py()])[0] if is_whole else ids[start:end], "<u4")

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all(pa.array([text])))


def without_clean_up(tokenizer: Tokenizer) -> Tokenizer:
    """A tokenizer with the same model that only splits at white space, or ``tokenizer`` itself if words of a-z need more than that."""
    from tokenizers import Tokenizer, pre_tokenizers

    letters, clean_up, splitter = string.ascii_lowercase, tokenizer.normalizer, tokenizer.pre_tokenizer
    if (clean_up and clean_up.normalize_str(letters) != letters or not splitter or splitter.pre_tokenize_str(letters) != [(letters, (0, 26))]
            or any(token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values())):
        return tokenizer
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return plain


def joined(words: pa.Array) -> list[str]:
    """``words`` with spaces between them, in texts of up to JOINED_WORDS."""
    starts = pa.array([*range(0, len(words), JOINED_WORDS), len(words)], pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(starts, words), pa.scalar(" ", words.type)).to_pylist()


_encoders: dict[str, WordEncoder] = {}


def encoder_of(path: str) -> WordEncoder:
    """The encoder, kept from task to task of a Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_blocks(documents: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                       end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Write a token store of ``documents`` in ascending order of their ids and return it as read back.

    Every document ends with ``end_id``; a NULL or empty text is that id alone.  Rows with equal ids all stay, ordered by
    text.  NULL ids come first.  ``tokenizer`` is the path of a tokenizers file, readable by all executors.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, block = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[np.ndarray] = []

        def made() -> pa.RecordBatch:
            packed = pack(np.concatenate(held), encoder.bits)
            row = {"part": part, "block": block, "doc_ids": names, "lengths": [len(x) for x in held], "bits": encoder.bits, "packed": packed}
            kinds = {"part": pa.int32(), "block": pa.int32(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()),
                     "bits": pa.int32(), "packed": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([row[n]], t) for n, t in kinds.items()], list(kinds))

        size = 0
        for batch in batches:
            encoded = chain.from_iterable(map(encoder.encode_all, slices(batch.column(1), SLICE_BYTES)))
            for name, ids in zip(batch.column(0).to_pylist(), encoded):
                names.append(name)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= block_tokens:
                    yield made()
                    names, held, size, block = [], [], 0, block + 1
        if held:
            yield made()
        encoder.forget()

    ordered = (documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def document_tokens(blocks: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document of a token store, from its packed ids.

    ``start`` is the number of tokens before the document in the whole store, and ``ids_crc32`` the checksum of its ids as
    little-endian 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, block, names, lengths, bits, packed in zip(*(column for column in batch.columns)):
                counts = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(counts)
                ids = unpack(packed.as_buffer(), bits.as_py(), 0, int(ends[-1])).astype("<u4").tobytes()
                sums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends, counts)]
                same = [pa.array(np.full(len(counts), x.as_py()), pa.int32()) for x in (part, block)]
                yield pa.RecordBatch.from_arrays([*same, names.values, pa.array(ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                                                 ["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])

    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    counted = parts.orderBy("part").collect()  # one row for each task that wrote
    before = accumulate((row["n"] for row in counted), initial=0)
    offsets = blocks.sparkSession.createDataFrame([(row["part"], n) for row, n in zip(counted, before)], "part int, before long")
    inside_part = sizes.join(F.broadcast(offsets), "part").selectExpr(
        "part", "block", "before + coalesce(sum(n) over (partition by part order by block rows between unbounded preceding "
        "and 1 preceding), 0) as first")
    rows = blocks.mapInArrow(read, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return rows.join(inside_part, ["part", "block"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenized(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` to a new token store in the shared folder and list what it holds."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return document_tokens(write_token_blocks(documents, run_folder(spark, "tokens"), path))


def run_token_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in a token store of all documents."""
    return tokenized(spark, read_table(spark, tables_dir, "documents"))
