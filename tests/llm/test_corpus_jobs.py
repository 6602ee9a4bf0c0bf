"""Corpus jobs against brute force on small built tables with odd rows.  All texts are made up for the tests."""

import hashlib
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import (chat_turns, decontamination, main_text, mixing, near_duplicates, quality_rules, repeated_text, shards,
                            token_blocks, url_trust)

SHAPE = "doc_id long, text string, source string, order string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed")
    return {1: base, 2: base, 3: near, 4: prose(4, 150), 5: "", 6: None, 7: "###$$$ %%% " * 40, 8: "été " * 3, 9: prose(9, 60) + " " + base[:300],
            10: prose(10, 20000)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a" if i % 3 else None, "x") for i, t in texts.items()], SHAPE)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SHAPE)


def test_quality_votes(documents, empty):
    rows = {r.doc_id: r.quality for r in quality_rules.judged(documents).collect()}
    assert rows[1].n_words == 200 and rows[7].base_failed and not rows[6].kept and rows[6].n_words == 0
    assert quality_rules.keep_good_documents(documents).columns == documents.columns
    assert quality_rules.judged(empty).count() == 0


def test_votes_are_counted_with_one_computation_of_the_statistics(spark, documents, monkeypatch):
    computed, kind = spark.sparkContext.accumulator(0), quality_rules.text_statistics.returnType
    statistics = quality_rules.text_statistics.func

    @F.arrow_udf(kind)
    def counting(texts: pa.Array) -> pa.Array:
        computed.add(len(texts))
        return statistics(texts)

    monkeypatch.setattr(quality_rules, "text_statistics", counting)
    quality_rules.judged(documents)
    assert computed.value == documents.count()


def test_votes_find_the_only_rule_that_sees_a_kind_of_junk():
    patterns = np.array([[1] * 7, [2, 1, 1, 1, 1, 1, 1], [1, 2, 1, 2, 2, 2, 1]])
    model = quality_rules.fit_votes(patterns, np.array([9000.0, 600.0, 400.0]))
    assert model.weights[0][2] < -2 and model.weights[1][2] < -2


def test_near_duplicates(documents, empty):
    rows = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents).collect()}
    assert rows == {i: 1 if i in (1, 2, 3) else i for i in range(1, 11)}
    assert near_duplicates.drop_near_duplicates(documents).count() == 8
    assert near_duplicates.duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("cell_units", [near_duplicates.CELL_UNITS, 5000])
def test_copies_unlike_each_other_meet_in_a_late_original(spark, monkeypatch, cell_units):
    monkeypatch.setattr(near_duplicates, "CELL_UNITS", cell_units)
    rng, original = random.Random(5), prose(50, 200).split()
    copies = []
    for i in range(300):
        words = list(original)
        for at in rng.sample(range(10, 190, 10), 4):
            words[at] = f"changed{i}x{at}"
        copies.append((i, " ".join(words)))
    rows = near_duplicates.duplicate_classes(spark.createDataFrame([*copies, (1000, " ".join(original))], "doc_id long, text string")).collect()
    assert len(rows) == 301 and {r.class_id for r in rows} == {0}


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_benchmark_hits(spark, documents, empty, texts, block_words):
    words = texts[4].split()
    items = [(1, " ".join(words[20:40]).upper()), (2, " ".join(words[30:50])), (3, "été"), (4, None), (5, prose(77, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r.benchmark for r in decontamination.benchmark_hits(documents, benchmark, block_words=block_words).collect()}
    assert (rows[4].n_hit, rows[4].items, rows[4].contaminated) == (30, ["1", "2"], True)
    assert (rows[8].n_hit, rows[8].items) == (3, ["3"])
    assert all(rows[i].n_hit == 0 and not rows[i].contaminated for i in (1, 5, 6, 7, 10))
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0
    assert decontamination.benchmark_hits(documents, benchmark.limit(0)).where("benchmark.contaminated").isEmpty()


def test_mixture(spark, empty):
    many = spark.range(20000).selectExpr("id as doc_id", "'word' as text", "if(id % 4 = 0, 'small', 'large') as source")
    shares = {r.source: r["count"] for r in mixing.mixture(many, weights={"small": 1.0, "large": 1.0}).groupBy("source").count().collect()}
    assert all(abs(n - 10000) < 400 for n in shares.values())
    assert mixing.mixture(empty).count() == 0 and mixing.mixture(many).columns == many.columns
    assert abs(mixing.poisson_steps(2.0)[0] - np.exp(-2)) < 1e-12


def test_token_blocks_round_trip(spark, documents, texts, tmp_path):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    blocks = token_blocks.write_token_blocks(documents, f"{tmp_path}/tokens", path, block_tokens=300)
    rows = {r.doc_id: r for r in token_blocks.document_tokens(blocks).collect()}
    start = 0
    for i, text in texts.items():
        ids = np.array([*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids = np.arange(1000, dtype=np.uint32)
    assert (token_blocks.unpack(token_blocks.pack(ids, 11), 11, 333, 100) == ids[333:433]).all()


def test_repeated_text(documents, texts, empty):
    seen, rows = set(), {r.doc_id: r for r in repeated_text.without_repeats(documents).collect()}
    for i, text in texts.items():
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(raw[at:at + 100])
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].kept_sha256) == (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    assert repeated_text.without_repeats(empty).count() == 0


def test_shards(spark, documents):
    rows = shards.document_shards(documents.unionByName(documents)).collect()
    assert len(rows) == 20 and all(r.grown_shard in (r.shard, 16) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_distrust_follows_links_backward(spark):
    page = '<a href="https://BAD.net/x">x</a>'
    pages = spark.createDataFrame([(1, "http://bad.net/a", None), (2, "http://links.com/a?b", page), (3, "http://fine.com/", "<a href='/x'>y</a>"),
                                   (4, None, ""), (5, "no address", page)], "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judged_pages(pages).collect()}
    assert rows[1] == ("bad.net", "/a", "net/", "block") and rows[3] == ("fine.com", "/", None, "allow")
    assert rows[2] == ("links.com", "/a", None, "block") and rows[5][3] == "block" and rows[4][:2] == ("", "")


def test_main_text():
    page = ("<body><nav><a href=/>Home</a></nav><div class='side sidebar'>Offers</div><article><h1>Title</h1><p>One &amp; <b>two\n three.<p>Four."
            "<script>'</p>'</script></article><div id=comments><p>A long comment by a reader, longer than the article.</div></body>")
    assert main_text.main_text(page) == "Title\n\nOne & two three.\n\nFour."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>x") == ""


def test_main_text_in_several_sections():
    parts = [[prose(10 * i + j, 40) for j in range(3)] for i in range(2)]
    sections = "".join(f"<section><h2>Part {i}</h2>" + "".join(f"<p>{p}</p>" for p in part) + "</section>" for i, part in enumerate(parts))
    page = f"<body><div><a href=/>Home</a> <a href=/x>More</a></div><div><h1>Title</h1>{sections}</div><div>Imprint</div></body>"
    assert main_text.main_text(page).split("\n\n") == ["Title", "Part 0", *parts[0], "Part 1", *parts[1]]


def test_roles_are_recovered_without_markers(spark):
    turns = [(c, t, None if c % 3 == 0 and t == 1 else ("user", "assistant")[t % 2], "Why is that?" if t % 2 == 0 else "Because it is so.")
             for c in range(60) for t in range(4)] + [(99, None, None, None)]
    rows = chat_turns.canonical_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert rows.count() == len(turns)
    assert rows.where("conv_id < 60").where(F.col("role") != F.when(F.col("turn") % 2 == 0, "user").otherwise("assistant")).isEmpty()


def test_long_conversations_are_cut_by_lines_and_keep_their_marks(spark, monkeypatch):
    monkeypatch.setattr(chat_turns, "STRETCH", 64)
    # Made-up lines: one speaker throughout, without a conversation id, many of them without a turn.
    turns = [(None, t if t >= 100 else None, "user", f"Line {t}") for t in range(500)]
    lines = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = [r.rendered for r in chat_turns.canonical_turns(lines).collect()]
    assert len(rows) == 500
    assert sum("<|user|>" in r for r in rows) == 1 and sum("<|end|>" in r for r in rows) == 1
    cut = chat_turns.in_stretches(lines.selectExpr("conv_id as conv", "turn", "0 as part", "text"))
    assert cut.groupBy("stretch").count().agg(F.max("count")).first()[0] <= 64 + 2 * chat_turns.CONTEXT


def test_recorded_speakers_stay(spark):
    # Made-up chats that alternate strictly, but for one in which the user speaks twice.
    turns = [(c, t, ("user", "assistant")[t % 2], "Fine.") for c in range(2000) for t in range(4)] + [(-1, 0, "user", "Fine."), (-1, 1, "user", "Fine.")]
    rows = chat_turns.canonical_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [r.role for r in rows.where("conv_id = -1").collect()] == ["user", "user"]


def test_transcripts_in_one_text_are_split_and_other_speakers_keep_their_names(spark):
    # Made-up chats.
    turns = [(1, 0, None, "User: Hi there\nand hello\n**Assistant:** Good day: how can I help?\nUser: Tea: green"),
             (2, 0, "user", "What's the time?\nAssistant: is a word"), (2, 1, " Tool ", "12:30"), (2, 2, "clock", "12:31"), (2, 3, "", "Assistant: Half past twelve.")]
    rows = chat_turns.canonical_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    told = {(r.conv_id, r.turn, r.part): (r.role, r.rendered) for r in rows.collect()}
    assert told == {(1, 0, 0): ("user", "<|user|>\nHi there\nand hello\n<|end|>\n"),
                    (1, 0, 1): ("assistant", "<|assistant|>\nGood day: how can I help?\n<|end|>\n"),
                    (1, 0, 2): ("user", "<|user|>\nTea: green\n<|end|>\n"),
                    (2, 0, 0): ("user", "<|user|>\nWhat's the time?\nAssistant: is a word\n<|end|>\n"),
                    (2, 1, 0): ("tool", "<|tool|>\n12:30\n<|end|>\n"), (2, 2, 0): ("clock", "<|clock|>\n12:31\n<|end|>\n"),
                    (2, 3, 0): ("assistant", "<|assistant|>\nHalf past twelve.\n<|end|>\n")}


def test_most_hidden_speakers_come_back(spark):
    # Made-up chats in which short questions get long answers; every third speaker is hidden.
    rng = random.Random(3)
    turns = []
    for c in range(400):
        asks = True
        for t in range(8):
            turns.append((c, t, "user" if asks else "assistant", "Why is that?" if asks and rng.random() < 0.8 else prose(8 * c + t, 6 if asks else 40)))
            asks = not asks if rng.random() < 0.85 else asks
    hidden = {(c, t) for c, t, _, _ in turns if rng.random() < 1 / 3}
    given = [(c, t, None if (c, t) in hidden else role, text) for c, t, role, text in turns]
    rows = chat_turns.canonical_turns(spark.createDataFrame(given, "conv_id long, turn long, role string, text string"))
    told, truth = {(r.conv_id, r.turn): r.role for r in rows.collect()}, {(c, t): role for c, t, role, _ in turns}
    assert all(told[key] == truth[key] for key in truth.keys() - hidden)
    assert sum(told[key] == truth[key] for key in hidden) >= 0.95 * len(hidden)


PARAGRAPHS = "".join(f"<p>{prose(900 + i, 40)}</p>" for i in range(3))


@pytest.mark.parametrize("wrapper", ['<div class="content has-sidebar">%s</div>', '<div class="no-comments post">%s</div>', "<form action=x>%s</form>",
                                     '<div class="entry share-open">%s</div>', '<div class="social"><article>%s</article></div>'])
def test_wrappers_of_an_article_stay(wrapper):
    page = f"<body><nav><a href=/>Home</a></nav>{wrapper % PARAGRAPHS}<div class=sidebar><p>Offers of the day</p></div></body>"
    assert main_text.main_text(page).split("\n\n") == [prose(900 + i, 40) for i in range(3)]


def test_inline_mathematics_stays():
    page = "<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p></article>"
    assert main_text.main_text(page) == "So x=2 holds."


def test_time_of_broken_markup_grows_with_its_length():
    def seconds(page):
        began = time.process_time()
        main_text.main_text(page)
        return time.process_time() - began

    for start, again in (("", "</b>"), ("<b>" * 50_000, "</i>"), ("<ul><li><ul>" + "<b>" * 50_000, "<li>x</li>"), ("", "<a")):
        assert seconds(start + again * 100_000) < 10
