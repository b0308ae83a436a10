"""Attribution rules checked against a brute-force computation on hand-made rows."""

import datetime as dt
import random

import pytest

from adreach.operators import attribution as attr

T0 = dt.datetime(2024, 3, 1)


def _rows(seed=5):
    rnd = random.Random(seed)
    touches, convs = [], []
    for v in range(6):
        viewer = f"V{v}"
        for i in range(rnd.randint(0, 12)):
            # Coarse times so that equal timestamps and same-day ties occur.
            ts = T0 + dt.timedelta(hours=6 * rnd.randint(0, 20))
            touches.append((f"E{v}{i:02d}", viewer, ts, f"C{rnd.randint(1, 3)}"))
        for j in range(rnd.randint(0, 4)):
            ts = T0 + dt.timedelta(hours=6 * rnd.randint(0, 20))
            convs.append((f"K{v}{j}", viewer, ts, rnd.choice([None, 10.0, 25.5])))
    return touches, convs


def _brute(touches, convs, pick):
    out = {}
    for cid, viewer, cts, value in convs:
        cands = [t for t in touches if t[1] == viewer and t[2] <= cts]
        if cands:
            out[cid] = pick(cands)[0]
    return out


@pytest.fixture(scope="module")
def frames(spark):
    touches, convs = _rows()
    t = spark.createDataFrame(touches, "exposure_id string, viewer_id string, ts timestamp_ntz, campaign_id string")
    c = spark.createDataFrame(convs, "conversion_id string, viewer_id string, timestamp timestamp_ntz, value double")
    return touches, convs, t, c


def test_last_touch_is_latest_then_smallest_id(frames):
    touches, convs, t, c = frames
    want = _brute(touches, convs, lambda cs: sorted(cs, key=lambda x: (-x[2].timestamp(), x[0]))[0])
    got = {r["conversion_id"]: r["exposure_id"] for r in attr.last_touch(t, c).collect()}
    assert got == want


def test_first_touch_is_earliest_then_smallest_id(frames):
    touches, convs, t, c = frames
    want = _brute(touches, convs, lambda cs: sorted(cs, key=lambda x: (x[2], x[0]))[0])
    got = {r["conversion_id"]: r["exposure_id"] for r in attr.first_touch(t, c).collect()}
    assert got == want


def test_linear_and_time_decay_credits_sum_to_one(frames):
    touches, convs, t, c = frames
    for model in (attr.linear, attr.time_decay):
        sums = {}
        for r in model(t, c).collect():
            sums[r["conversion_id"]] = sums.get(r["conversion_id"], 0.0) + r["credit"]
        assert set(sums) == set(_brute(touches, convs, lambda cs: cs[0]))
        assert all(abs(s - 1.0) < 1e-9 for s in sums.values())


def test_time_decay_never_favours_an_earlier_touch(frames):
    _, _, t, c = frames
    rows = attr.time_decay(t, c).join(t.select("exposure_id", "ts"), "exposure_id").collect()
    by_conv = {}
    for r in rows:
        by_conv.setdefault(r["conversion_id"], []).append((r["ts"], r["credit"]))
    for pairs in by_conv.values():
        pairs.sort()
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))
