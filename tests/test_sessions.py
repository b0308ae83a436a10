"""Viewing sessions in a stream equal those computed at once, whatever the order of arrival. All impressions are made up."""

import datetime as dt
import os
import random

import pytest

from adreach.session import run_dir
from adreach.sources.files import from_local
from adreach.streaming import sessions

T0 = dt.datetime(2024, 3, 1)


def plain(rows, gap):
    out, seen = [], set()
    by_viewer = {}
    for key, ad, viewer, ts, *_ in rows:
        if key not in seen and ts is not None:
            by_viewer.setdefault(viewer, []).append((ts, "C" + ad[1:]))
        seen.add(key)
    for viewer, shown in by_viewer.items():
        shown.sort()
        start = 0
        for i in range(1, len(shown) + 1):
            if i == len(shown) or shown[i][0] - shown[i - 1][0] > dt.timedelta(minutes=gap):
                part = shown[start:i]
                out.append((viewer, part[0][0], part[-1][0], len(part), len({c for _, c in part})))
                start = i
    return sorted(out)


@pytest.fixture(scope="module")
def dims(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "session_dims")
    from_local(spark, [(f"C{i}", "x", None, None, 1) for i in range(3)], "campaigns").write.parquet(f"{folder}/campaigns.parquet")
    from_local(spark, [(f"A{i}", f"C{i}", "banner", 15) for i in range(3)], "ads").write.parquet(f"{folder}/ads.parquet")
    from_local(spark, [(f"V{i}", 30, "F", "x") for i in range(4)], "viewers").write.parquet(f"{folder}/viewers.parquet")
    return folder


def impression(number, viewer, minutes, ad="A1"):
    ts = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
    return (f"E{number}", ad, viewer, ts, "mobile", "text")


def arrive(spark, landing, name, rows):
    from_local(spark, rows, "exposures").coalesce(1).write.parquet(os.path.join(landing, f"exposures-{name}.parquet"))


def test_late_rows_extend_join_and_replace_delivered_sessions(spark, dims):
    base = run_dir(spark, "session_test")
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    store = sessions.SessionStore(spark, os.path.join(work, "sessions"), 30)
    days = [
        # Exactly 30 minutes belong to the session, a second more does not. V1 goes on later.
        [impression(1, "V0", 0), impression(2, "V0", 30, "A2"), impression(3, "V0", 60 + 1 / 60), impression(4, "V1", 500), impression(5, "V9", 1)],
        [impression(6, "V1", 520), impression(2, "V0", 30, "A2"), impression(7, "V2", 2000), impression(8, "V2", None)],
        # Late: one joins the two sessions of V0, one comes before all others.
        [impression(9, "V0", 45, "A0"), impression(10, "V0", -500), impression(11, "V1", 3000)],
        [impression(12, "V0", -490), impression(13, "V3", 9000)],
    ]
    seen = []
    for number, rows in enumerate(days):
        arrive(spark, landing, number, rows)
        seen += [r for r in rows if r[2] != "V9"]
        found = sorted(map(tuple, sessions.stream_viewer_sessions(spark, landing, dims, work).collect()))
        assert found == plain(seen, 30), number
        clock = max(r[3] for r in seen if r[3])
        ended = [s for s in plain(seen, 30) if s[2] + dt.timedelta(minutes=30) < clock]
        assert sorted((r.viewer_id, r.session_start) for r in store.delivered().collect()) == [s[:2] for s in ended]
    assert store.open_sessions().count() == 1


def test_random_arrivals_in_many_batches_with_a_repeated_batch(spark, dims):
    base, draw = run_dir(spark, "session_test"), random.Random(2)
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    rows = [impression(i, f"V{draw.randint(0, 3)}", draw.randint(0, 4000), f"A{draw.randint(0, 2)}") for i in range(300)]
    for number in range(4):
        arrive(spark, landing, number, rows[number::4] + rows[:5])
    found = sessions.stream_viewer_sessions(spark, landing, dims, work, 10, files_per_batch=2)
    assert sorted(map(tuple, found.collect())) == plain(rows, 10)


def test_a_batch_done_twice_counts_once(spark):
    store, draw, rows = sessions.SessionStore(spark, run_dir(spark, "session_test"), 30), random.Random(6), []
    for epoch in range(3):
        part = [impression(100 * epoch + i, f"V{i % 3}", draw.randint(0, 2000)) for i in range(40)]
        rows += part
        batch = spark.createDataFrame([(r[2], r[3], "C1") for r in part], "viewer_id string, timestamp timestamp_ntz, campaign_id string")
        store.add(batch, epoch)
        store.add(batch, epoch)  # as after a stop between the batch's log entry and the stream's own
    found = store.delivered().unionByName(store.open_sessions())
    assert sorted((r.viewer_id, r.session_start, r.session_end, r.impressions, 1) for r in found.collect()) == plain(rows, 30)
