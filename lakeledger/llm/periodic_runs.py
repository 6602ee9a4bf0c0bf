"""Periodic runs: stretches in which a text says the same few words over and over.

Words that repeat with period q lie on one diagonal: each equals the word q places, the lag, before it.  A diagonal grows
with every further match, and when it ends long enough it is a run.  Comparing each word with all its earlier occurrences
would cost the square of a frequent word, so diagonals are opened sparsely.  A word is compared with the nearest earlier
place where the same ``span`` of words begins, and the span grows with the lag: 3 words for lag 1, 6 for lags 2 and 3, 12 for
lags 4 to 7, and so on.  A run holds at least four periods, hence several whole spans of its lag, and inside a run no span
that is longer than the period recurs any earlier than one period on.  So the nearest place is always enough: every run is
found, with its smallest period, in O(n log n).  Only words whose span recurs go on to the next, doubled span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakeledger.llm.words import MULTIPLIER, SPACED, Words, hash_words, in_slices, mixed, text_bytes

#: A run is at least this many words long, and at least this many times its period.
MIN_WORDS, MIN_REPEATS = 6, 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = StructType([StructField("runs", ArrayType(StructType([StructField(f.name, LongType()) for f in RUN]))),
                    StructField("collapsed", StringType())])


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two strings of words put together."""
    return mixed(left * np.uint64(MULTIPLIER) + right)


def nearest_earlier(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far back each place finds its key again (0: nowhere), and whether another place, earlier or later, has it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    lags, shared = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    lags[order[1:][same]] = (places[order[1:]] - places[order[:-1]])[same]
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return lags, shared


def find_runs(words: Words) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order; ``start`` counts words from 0 within the text."""
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    last = words.starts[text + 1]
    # No diagonal crosses from one text into the next: equal words of different texts get different values.
    values = joined(mixed(text.astype(np.uint64) + np.uint64(1)), words.hashes)
    places = np.flatnonzero(np.arange(len(text)) + 3 <= last)
    spans = np.zeros_like(values)
    spans[places] = joined(joined(values[places], values[places + 1]), values[places + 2])
    found, span, lag = [np.zeros((0, 4), np.int64)], 3, 1
    while len(places):
        lags, shared = nearest_earlier(spans[places], places)
        on = (lags >= lag) & (lags < 2 * lag)
        at, by = places[on], lags[on]
        opens = np.flatnonzero(np.diff(at, prepend=-2) - 1 | np.diff(by, prepend=0))
        closes = np.append(opens[1:], len(at))[:len(opens)] - 1
        start, period = at[opens] - by[opens], by[opens]
        length = at[closes] + span - start
        long_enough = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([text[start], start - words.starts[text[start]], length, period], axis=1)[long_enough])
        recurs = np.zeros(len(text) + span, bool)
        recurs[places[shared]] = True
        span, lag = 2 * span, 2 * lag
        going = places[(places + span <= last[places]) & (MIN_REPEATS * lag <= counts[text[places]])]
        places = going[recurs[going] & recurs[going + span // 2]]
        spans[places] = joined(spans[places], spans[places + span // 2])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


@in_slices
def runs_of(texts: pa.Array) -> pa.Array:
    """The runs of each text, and its words without all but the first period of every run."""
    words = hash_words(*text_bytes(texts), SPACED)
    runs = find_runs(words)
    begins, ends = words.starts[runs[:, 0]] + runs[:, 1] + runs[:, 3], words.starts[runs[:, 0]] + runs[:, 1] + runs[:, 2]
    covered = np.zeros(words.starts[-1] + 1, np.int64)
    np.add.at(covered, begins, 1)
    np.add.at(covered, ends, -1)
    kept = np.cumsum(covered) == 0
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    collapsed = []
    for i, value in enumerate(texts.cast(pa.large_binary())):
        said = (value.as_py() or b"").split()
        if bounds[i] < bounds[i + 1]:
            said = [said[j] for j in np.flatnonzero(kept[words.starts[i]:words.starts[i + 1]])]
        collapsed.append(b" ".join(said))
    rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, c])) for c in (1, 2, 3)], fields=list(RUN))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def with_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with their periodic runs.

    Words are separated by ASCII white space and compared as stored.  ``runs`` lists (start, length, period) of every longest
    stretch of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` times its smallest period, in words, by start, then period.
    ``collapsed`` is the text with only the first period of each run, words joined by one space.

    Every row stays, repeated ones too.  A NULL or empty text has no runs and collapses to an empty text.  Columns of
    ``documents`` named ``runs`` or ``collapsed`` are replaced.
    """
    taken = "_".join(["found", *documents.columns])
    found = documents.withColumn(taken, F.arrow_udf(runs_of, FOUND)(F.col(text)))
    return found.withColumns({"runs": F.col(taken)["runs"], "collapsed": F.col(taken)["collapsed"]}).drop(taken)


def run_summary(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the number of runs, its longest run, and checksums of all runs and of the collapsed text.

    Of runs with equal length the first counts, then the one of smaller period.  Without a run its four columns are NULL.
    """
    rows = with_runs(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = rows.select("doc_id", "runs", "collapsed", longest.alias("best"), lines.alias("lines"))
    length, start, period = F.col("best")["length"], -F.col("best")["col2"], -F.col("best")["col3"]
    return best.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                       period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                       F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
