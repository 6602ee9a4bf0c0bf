"""Word-wise encoding equals whole texts for any tokenizer.  Texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeledger.llm.token_blocks import WordEncoder

PARTS = ["The", "don't", " ", "  ", "\n", "\t", "É", "ß", "12", "...", "word,", "İ", "<|", "<|endoftext|>", "\u00a0", "漢字", "🙂", "-", "'s"]


@pytest.mark.parametrize("name,by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_same_ids_as_whole_texts(name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer, rng = WordEncoder(path), Tokenizer.from_file(path), random.Random(2)
    assert encoder.by_word == by_word
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        assert np.array_equal(encoder.encode(text), tokenizer.encode(text, add_special_tokens=False).ids), text


def test_words_are_encoded_once_whatever_marks_follow():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode("madeup, inventé!")
    seen, encoded = [], encoder.encoded
    encoder.encoded = lambda texts: seen.extend(texts) or encoded(texts)
    text = "madeup! inventé, Madeup"
    assert np.array_equal(encoder.encode(text), encoder.tokenizer.encode(text, add_special_tokens=False).ids)
    assert not seen


def test_new_words_of_many_texts_are_encoded_together():
    encoder, rng = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdeé", k=7)) + rng.choice(["", ",", "?!"]) for _ in range(20)) for _ in range(400)]
    texts[5:5] = [None, "", " \n", "Some <|endoftext|> inside", "b2b, it's 1.5"]
    calls, encoded = [], encoder.encoded
    encoder.encoded = lambda *given: calls.append(given) or encoded(*given)
    found = list(encoder.encode_all(pa.array(["left out", *texts])[1:]))
    assert len(calls) < 50 and len(found) == len(texts)
    for text, ids in zip(texts, found):
        assert np.array_equal(ids, encoder.tokenizer.encode(text or "", add_special_tokens=False).ids), text


@pytest.mark.parametrize("letter", ["é", "É", "İ", "\u0958", "\ufb1d", "\U00010d50", "漢", "ª", "ⅷ", "²", "e\u0301", "ǅ", "Σ"])
def test_marks_after_unusual_letters(letter):
    """Letters that the tokenizer's clean-up takes apart, or that are newer than its tables, alone first and then with marks."""
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in (letter, f"a{letter}", f"{letter}... a{letter}?! {letter}a{letter}, {letter}'s"):
        assert np.array_equal(encoder.encode(text), encoder.tokenizer.encode(text, add_special_tokens=False).ids), text


def test_workers_forget_words_after_a_task(spark, tmp_path):
    from lakeledger.llm import token_blocks

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"encoders": [len(token_blocks._encoders)], "words": [sum(len(e.known) for e in token_blocks._encoders.values())]})

    documents = spark.range(64).selectExpr("id as doc_id", "concat('some made up words ', id) as text")
    token_blocks.write_token_blocks(documents, f"{tmp_path}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = spark.range(0, 64, 1, 16).mapInArrow(remembered, "encoders long, words long").collect()
    assert any(row.encoders for row in rows) and not any(row.words for row in rows)
