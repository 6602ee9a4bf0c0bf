"""Text scores against plain counting, and what the model learns of texts it hasn't seen.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import language_model, log_bilinear
from lakeledger.llm.language_model import score_texts

SHAPE = "doc_id long, text string, score string"


def sentence(rng):
    """Words of which each allows only a few next ones, and a rare name."""
    words, at = [], rng.randrange(40)
    for _ in range(rng.randint(5, 40)):
        words.append(f"w{at}")
        at = (3 * at + rng.randrange(2)) % 40
    return " ".join([*words, f"Name{rng.randrange(2000)}"])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return {i: sentence(rng) for i in range(1500)} | {2000: None, 2001: "", 2002: "Été\xa0É  W1\n", 2003: "w1 " * 5000}


@pytest.mark.parametrize("head,classes", [(1 << 19, 64), (50, 16)])
def test_counts_and_held_out_texts(spark, texts, head, classes, monkeypatch):
    monkeypatch.setattr(language_model.Head.__init__, "__defaults__", (head,))
    rows = score_texts(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SHAPE), F.col("doc_id") % 7 == 2, classes=classes).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts.items()}
    counts = Counter(token for i, of in tokens.items() if i % 7 != 2 for token in of)
    n, v = sum(counts.values()), len(counts)
    for row in rows:
        of = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id % 7 == 2, len(of), sum(t in counts for t in of), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in of))
    unseen = [row for row in rows if row.held_out]
    gain = (sum(row.score for row in unseen) - sum(row.base_score for row in unseen)) / sum(row.n_tokens for row in unseen)
    assert len(rows) == len(texts) and gain > (0.3 if classes == 64 else 0)


def test_scores_do_not_depend_on_the_head(spark, texts, monkeypatch):
    few = spark.createDataFrame([(i, texts[i], "x") for i in range(200)], SHAPE).coalesce(1)
    first = {row.doc_id: row.score for row in score_texts(few, F.lit(False), classes=16).collect()}
    monkeypatch.setattr(language_model.Head.__init__, "__defaults__", (20,))
    assert {row.doc_id: row.score for row in score_texts(few, F.lit(False), classes=16).collect()} == pytest.approx(first, rel=0.02)


def test_probabilities_of_all_classes_add_up_to_one():
    model = log_bilinear.untrained(np.full(50, 0.02), seed=5)
    before = np.repeat([[3], [7]], 50, axis=1)
    assert np.exp(log_bilinear.log_probabilities(model, np.arange(50), before)).sum() == pytest.approx(1, abs=1e-5)


def test_odd_tables(spark):
    twice = score_texts(spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], SHAPE), F.col("doc_id") == 2).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known) for r in twice) == [("1", 3, 3), ("1", 3, 3), ("None", 1, 1)]
    assert score_texts(spark.createDataFrame([], SHAPE), F.lit(False)).count() == 0
    (unknown,) = score_texts(spark.createDataFrame([(1, "a b", "x")], SHAPE), F.lit(True)).collect()
    assert unknown.train_tokens == unknown.n_known == 0 and unknown.base_score == 0 and math.isfinite(unknown.score)
