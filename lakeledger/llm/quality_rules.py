"""Quality filter by weak supervision: simple rules vote or abstain, and expectation-maximisation weighs their votes.

No rule alone decides.  Each rule calls a text good or bad, or abstains.  The votes of all texts are counted by
pattern, of which there are at most 3 ** rules whatever the size of the corpus; a latent-class model fitted to those
counts gives each vote its weight, and a text is kept if its probability of being good reaches the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeledger.llm.words import SPACED, count_bytes, hash_words, in_slices, shingles, text_bytes
from lakeledger.sources.tables import read_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks")
REPEATED_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _marks(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


SYMBOLS = _marks(b"#*$%&|<>")
UPPER = _marks(bytes(range(65, 91)))
DIGITS = _marks(b"0123456789")
PUNCTUATION = _marks(b".,;:!?")
#: Every code point has one byte that isn't a continuation byte; white space doesn't count.
WORD_CHARACTERS = (SPACED != 0) & ((np.arange(256) & 0xC0) != 0x80)


def _repeated_words(windows: np.ndarray, n_words: int) -> int:
    """Words covered by windows that occur at least twice."""
    if n_words < REPEATED_WINDOW or len(windows) < 2:
        return 0
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, again))
    edges[at] += 1
    edges[at + REPEATED_WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
@in_slices
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts over each whole text; a NULL text counts as empty."""
    data, starts = text_bytes(texts)
    words = hash_words(data, starts, SPACED)
    windows = shingles(words, REPEATED_WINDOW)
    raw = data.tobytes()
    lines = np.array([_lines(raw[a:b]) for a, b in zip(starts[:-1], starts[1:])], np.int64).reshape(-1, 2)
    repeated = [_repeated_words(windows.hashes[a:b], n) for a, b, n in zip(windows.starts[:-1], windows.starts[1:], words.counts)]
    columns = (words.counts, count_bytes(data, starts, WORD_CHARACTERS), count_bytes(data, starts, SYMBOLS), lines[:, 1],
               lines[:, 0], repeated, count_bytes(data, starts, UPPER), count_bytes(data, starts, DIGITS),
               count_bytes(data, starts, PUNCTUATION))
    return pa.StructArray.from_arrays([pa.array(values, pa.int64()) for values in columns], list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Votes bad above ``bad``, good up to ``good``, and abstains between."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self, of: Column) -> Column:
        """0 abstain, 1 good, 2 bad."""
        part, whole = of[self.part], of[self.whole]
        return F.when(part > whole * self.bad, 2).when(part <= whole * self.good, 1).otherwise(0)


#: Shares above which a text looks bad: symbols, capitals, digits and punctuation for each word or character of prose.
RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    Rule("capitals", "n_upper", "word_chars", 0.1, 0.3),
    Rule("digits", "n_digits", "word_chars", 0.05, 0.25),
    Rule("punctuation", "n_marks", "n_words", 0.4, 1.0),
    Rule("repetition", "n_repeat_words", "n_words", 0.03, 0.2),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.05, 0.3),
    Rule("long_words", "word_chars", "n_words", 9.0, 14.0),
)


#: Belief that a text is good before its votes are weighed: without, and with, a rule that calls it bad.
UNOPPOSED, OPPOSED = 0.95, 0.1


@dataclass(frozen=True)
class VoteModel:
    """For each rule the log-likelihood ratio good : bad of its votes: abstain, good, bad."""

    weights: tuple[tuple[float, float, float], ...]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200, smoothing: float = 1.0) -> VoteModel:
    """Expectation-maximisation of a two-class model in which rules vote independently given the class.

    ``patterns`` holds one row of votes for each observed pattern.  The starting belief of a pattern stays part of its
    evidence in every round.  Without it the classes drift to whatever splits the votes best: a few rules that agree
    on one kind of junk would outvote the only rule that sees another kind.  Dirichlet smoothing keeps the weight of
    a rare vote finite.
    """
    if not len(patterns):
        return VoteModel(((0.0, 0.0, 0.0),) * len(RULES))
    start = np.where((patterns == 2).any(axis=1), OPPOSED, UNOPPOSED)
    votes = np.stack([patterns == v for v in range(3)], axis=2).astype(float)
    good = start
    for _ in range(rounds):
        tables = []
        for belief in (good, 1 - good):
            seen = np.einsum("p,prv->rv", counts * belief, votes) + smoothing
            tables.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        weights = tables[0] - tables[1]
        odds = np.log(start / (1 - start)) + np.einsum("prv,rv->p", votes, weights)
        updated = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        moved, good = np.abs(updated - good).max(), updated
        if moved < 1e-9:
            break
    return VoteModel(tuple(map(tuple, weights.tolist())))


def vote_counts(statistics: DataFrame, column: str) -> DataFrame:
    """How many texts with words show each pattern of votes: a column for each rule, and ``texts``.

    Texts without words are left out by the count, not by a filter.  Spark would move a filter below the votes and compute the
    statistics once more for it, in a second Python worker beside the first.
    """
    of = F.col(column)
    votes = statistics.select((of["n_words"] > 0).alias("has_words"), *(rule.vote(of).alias(rule.name) for rule in RULES))
    return votes.groupBy(*(rule.name for rule in RULES)).agg(F.count_if("has_words").alias("texts")).where("texts > 0")


def vote_model(statistics: DataFrame, column: str) -> VoteModel:
    """Fit the votes of every row; only the counts by vote pattern reach the driver."""
    names = [rule.name for rule in RULES]
    rows = vote_counts(statistics, column).collect()
    return fit_votes(np.array([[r[n] for n in names] for r in rows]), np.array([r["texts"] for r in rows], float))


def good_probability(of: Column, model: VoteModel) -> Column:
    votes = [rule.vote(of) for rule in RULES]
    start = F.when(F.greatest(*votes) == 2, OPPOSED).otherwise(UNOPPOSED)
    odds = F.log(start / (1 - start))
    for vote, (abstain, good, bad) in zip(votes, model.weights):
        odds = odds + F.when(vote == 2, bad).when(vote == 1, good).otherwise(abstain)
    return 1 / (1 + F.exp(-odds))


def base_failed(of: Column) -> Column:
    """Too short, or largely repeated: no vote can save such a text."""
    return (of["n_words"] < MIN_WORDS) | (100 * of["n_repeat_words"] > MAX_REPEATED_PERCENT * of["n_words"])


def judged(documents: DataFrame, text: str = "text", into: str = "quality", threshold: float = 0.5) -> DataFrame:
    """``documents`` with a struct column ``into``: the counts, ``base_failed``, ``probability`` and ``kept``.

    Every row stays, with all its columns.  A NULL or empty text has no words, fails the base rules and isn't kept.
    An empty table gives an empty result.
    """
    counted = documents.withColumn(into, text_statistics(F.col(text)))
    model = vote_model(counted, into)
    of = F.col(into)
    probability = good_probability(of, model)
    return counted.withColumn(into, of.withField("base_failed", base_failed(of)).withField("probability", probability)
                              .withField("kept", ~base_failed(of) & (probability >= threshold)))


def keep_good_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the votes keep, with their own columns."""
    column = "_".join(["quality", *documents.columns])
    return judged(documents, text, column).where(F.col(column)["kept"]).drop(column)


def run_quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and the verdict of the votes."""
    rows = judged(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
    return rows.select("doc_id", *(F.col("quality")[n].alias(n) for n in names))
