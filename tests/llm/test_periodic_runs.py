"""Periodic runs against a comparison of every word with every earlier one.  All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest

from lakeledger.llm.periodic_runs import run_summary, runs_of, with_runs


def by_comparing_all(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            at = max(end, at + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repetitive(rng):
    letters = "abcde"[:rng.choice([1, 2, 3, 5])]
    some = lambda most: rng.choices(letters, k=rng.randint(1, most))
    return some(60) + (some(9) * 30)[:rng.randint(1, 90)] + some(9) + (some(20) * 6)[:rng.randint(1, 100)]


@pytest.mark.parametrize("seed", range(20))
def test_same_runs_as_comparing_all_words(seed):
    rng = random.Random(seed)
    texts = [repetitive(rng) for _ in range(30)]
    for words, got in zip(texts, runs_of(pa.array([" ".join(words) for words in texts])).to_pylist()):
        runs = by_comparing_all(words)
        assert [tuple(run.values()) for run in got["runs"]] == runs
        assert got["collapsed"] == collapsed(words, runs)


def test_long_text_of_one_word_and_no_run_across_texts():
    rows = runs_of(pa.array(["no " * 300_000, "go go go", "go go go", " \n", "", None])).to_pylist()
    assert rows[0] == {"runs": [{"start": 0, "length": 300_000, "period": 1}], "collapsed": "no"}
    assert [row["runs"] for row in rows[1:]] == [[]] * 5 and [row["collapsed"] for row in rows[1:]] == ["go go go"] * 2 + [""] * 3


def test_odd_tables(spark):
    shape = "doc_id long, text string, runs string"
    rows = [(1, "a b " * 5, "mine"), (1, "a b " * 5, "mine"), (None, None, None), (3, "", "x")]
    found = with_runs(spark.createDataFrame(rows, shape))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted(str(r.collapsed) for r in found.collect()) == ["", "", "a b", "a b"]
    summary = {r.doc_id: r for r in run_summary(spark.createDataFrame(rows, shape)).collect()}
    assert summary[1][1:6] == (1, 0, 10, 2, 5000) and summary[None][1:6] == (0, None, None, None, None)
    assert with_runs(spark.createDataFrame([], shape)).count() == 0 and run_summary(spark.createDataFrame([], shape)).count() == 0
