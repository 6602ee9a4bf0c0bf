"""Token alignment against whole-text encoding and a count of all links.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from lakeledger.llm import token_alignment
from lakeledger.llm.token_alignment import IDS, TokenizerPair, align, alignment_summary, closed, compose, fragment, groups, pair_counts

TOKENIZERS = tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SIGNS = ["a", "the", "Unbelievable", "token", "  ", " ", " ", " ", "\n", "\t", "é", "ß", "漢字", "🙂", "don't", "12345", "...", "<|endoftext|>", "<s>", " ", "́"]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*TOKENIZERS)


def groups_of_whole(pair, text):
    """Groups by comparing the ends of all tokens of the text, encoded as a whole."""
    ids = pair.encoded([text])[0] if text else None
    if ids is None:
        return []
    sides = []
    for found, names in zip(ids, (pair.a_bytes, pair.b_bytes)):
        found = np.frombuffer(found, IDS).tolist()
        sides.append(list(zip(np.cumsum([len(names[i]) for i in found]).tolist(), found)))
    cuts = sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]})
    return [tuple([i for end, i in side if before < end <= cut] for side in sides) for before, cut in zip([0, *cuts], cuts)]


def summary_by_counting(found):
    links = {doc: [(a, b) for left, right in of for a in left for b in right] for doc, of in found.items()}
    counts = Counter(pair for pairs in links.values() for pair in set(pairs))
    best = {}
    for (a, _), count in counts.items():
        best[a] = max(count, best.get(a, 0))
    rows = {}
    for doc, of in found.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in of)
        rows[doc] = (sum(len(a) for a, _ in of), sum(len(b) for _, b in of), len(of), len(links[doc]),
                     sum(counts[pair] == best[pair[0]] for pair in links[doc]), sum(counts[pair] for pair in links[doc]),
                     hashlib.sha256(text.encode()).hexdigest() if text else "")
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = {i: "".join(rng.choices(SIGNS, k=rng.randint(1, 120))) for i in range(60)}
    return made | {100: None, 101: "", 102: " ", 103: "a▁b", 104: "x" * 700 + " end", 105: made[5]}


@pytest.mark.parametrize("chunk_bytes,head", [(1 << 16, 1 << 19), (40, 1 << 19), (7, 50)])
def test_same_as_whole_texts(spark, pair, texts, chunk_bytes, head, monkeypatch):
    monkeypatch.setattr(token_alignment.Head.__init__, "__defaults__", (head,))
    documents = spark.createDataFrame([(i, t, "mine") for i, t in texts.items()], "doc_id long, text string, row string")
    alignments = align(documents, TOKENIZERS, chunk_bytes=chunk_bytes)
    expected = {doc: groups_of_whole(pair, text) for doc, text in texts.items()}
    found = {doc: [] for doc in texts}
    for row in sorted(groups(alignments).collect()):
        found[row.doc_id].append((row.a, row.b))
    assert found == expected
    rows = alignment_summary(alignments, pair_counts(alignments)).collect()
    assert {row[0]: tuple(row)[1:] for row in rows} == summary_by_counting(expected)


def test_fragments_compose_in_any_order():
    rng = np.random.default_rng(1)
    a_ends, b_ends = (np.flatnonzero(rng.random(400) < share) + 1 for share in (0.4, 0.3))
    a_ends, b_ends = np.union1d(a_ends, [400]), np.union1d(b_ends, [400])
    a, b = np.arange(len(a_ends)).astype(IDS), np.arange(len(b_ends)).astype(IDS)
    parts = []
    for after in range(0, 400, 9):
        in_a, in_b = ((ends > after) & (ends <= after + 9) for ends in (a_ends, b_ends))
        parts.append(fragment(a[in_a], b[in_b], a_ends[in_a], b_ends[in_b]))
    whole = closed(fragment(a, b, a_ends, b_ends))
    assert closed(compose(parts)) == whole
    assert closed(compose([compose(parts[:7]), compose([compose(parts[7:8]), compose(parts[8:])])])) == whole


def test_repeated_rows_and_empty_table(spark):
    shape = "doc_id string, text string"
    twice = align(spark.createDataFrame([("x", "one two"), ("x", "one two"), (None, "one")], shape), TOKENIZERS)
    rows = alignment_summary(twice, pair_counts(twice)).collect()
    assert sorted((str(r.doc_id), r.n_groups, r.count_sum) for r in rows) == [("None", 1, 3), ("x", 2, 5), ("x", 2, 5)]
    none = align(spark.createDataFrame([], shape), TOKENIZERS)
    assert alignment_summary(none, pair_counts(none)).count() == 0
