"""The merge against a plain dictionary model, on generated snapshots and change logs."""

from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeledger.functions.timeparts import utc
from lakeledger.operators import cdc

BASE = utc(2024, 1, 20)
LOWER, UPPER = BASE + timedelta(hours=2), BASE + timedelta(hours=20)
KINDS = ["insert", "update", "delete", "DELETE", None]
SNAP_SCHEMA = "etldate timestamp, id bigint, v string, year int, month string, day string"
LOG_SCHEMA = ("etldate timestamp, etlindex bigint, kind string, id bigint, v string, year int, month string, "
              "day string")

change = st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 23), st.sampled_from(KINDS),
                   st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None]))


def model(snapshot: dict, changes: list) -> dict:
    """Per key the newest counted change wins (distinct times per key); a delete or NULL kind removes it."""
    out = dict(snapshot)
    newest = {}
    for key, hour, kind, seq, v in changes:
        ts = BASE + timedelta(hours=hour)
        if not (LOWER < ts < UPPER):
            continue
        if key not in newest or ts > newest[key][0]:
            newest[key] = (ts, kind, v)
    for key, (ts, kind, v) in newest.items():
        if kind is None or kind == "delete":
            out.pop(key, None)
        else:
            out[key] = v
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot_keys=st.sets(st.sampled_from([1, 2, 3, 4])), changes=st.lists(change, max_size=12))
def test_merge_matches_dictionary_model(spark, snapshot_keys, changes):
    seen, unique = set(), []
    for c in changes:
        if (c[0], c[1]) not in seen:
            seen.add((c[0], c[1]))
            unique.append(c)
    snap_time = BASE - timedelta(days=1)
    snap = spark.createDataFrame([(snap_time, k, "s", 2024, "01", "19") for k in sorted(snapshot_keys)], SNAP_SCHEMA)
    log = spark.createDataFrame([(BASE + timedelta(hours=h), seq, kind, key, v, 2024, "01", "20")
                                 for key, h, kind, seq, v in unique], LOG_SCHEMA)
    got = {r.id: r.v for r in cdc.apply_changes(snap, log, LOWER, UPPER).collect()}
    assert got == model({k: "s" for k in snapshot_keys}, unique)
