"""Hidden counts cannot be worked out from the report, and nothing is hidden in vain."""

import random

import numpy as np
import pytest

from adreach.operators import protection
from adreach.plans import analytics

from helpers import data_dir


def worked_out(lines, hidden):
    """Hidden counts that the sums of rows and columns fix, by linear algebra."""
    if not hidden:
        return set()
    order = sorted(hidden, key=str)
    sums = []
    for side in (0, 1):
        for name in {line[side] for line in lines}:
            # The parts of a row or column less its total are zero.
            sums.append([0 if line[side] != name else -1 if line[1 - side] == protection.ALL else 1 for line in order])
    matrix = np.array(sums, float).reshape(-1, len(order))
    rank = np.linalg.matrix_rank(matrix)
    return {line for i, line in enumerate(order) if np.linalg.matrix_rank(np.vstack([matrix, np.eye(len(order))[i]])) == rank}


def check(counts, minimum, hidden):
    small = {line for line, n in counts.items() if n < minimum}
    assert small <= hidden and not worked_out(counts, hidden)
    for line in hidden - small:
        assert worked_out(counts, hidden - {line}) & small


@pytest.mark.parametrize("seed", range(60))
def test_attacks_on_made_up_tables_fail(seed):
    draw = random.Random(seed)
    counts = {}
    for gender in range(draw.randint(1, 4)):
        for band in range(draw.randint(1, 6)):
            if draw.random() < 0.8 or not counts:
                n = draw.choice([1, 3, 9, 10, 11, 40, 200])
                g, b = (gender,), (band,)
                for line in ((g, b), (g, protection.ALL), (protection.ALL, b), (protection.ALL, protection.ALL)):
                    counts[line] = counts.get(line, 0) + n
    check(counts, 10, protection.to_hide(counts, 10))


def test_attacks_on_dirty_tables_fail(spark):
    profile = {(r.campaign_id, r.gender, r.age_band): r.viewers for r in analytics.audience_profile(spark, data_dir("odd")).collect()}
    found = analytics.protected_audience_report(spark, data_dir("odd")).collect()
    by_campaign = {}
    for r in found:
        row = protection.ALL if r.level in ("age_band", "campaign") else (r.gender,)
        column = protection.ALL if r.level in ("gender", "campaign") else (r.age_band,)
        same = [n for (c, g, b), n in profile.items() if c == r.campaign_id and row in (protection.ALL, (g,)) and column in (protection.ALL, (b,))]
        assert r.viewers in (None, sum(same))
        by_campaign.setdefault(r.campaign_id, ({}, set()))[0][row, column] = sum(same)
        if r.viewers is None:
            by_campaign[r.campaign_id][1].add((row, column))
    assert len(by_campaign) == len({c for c, _, _ in profile}) and any(hidden for _, hidden in by_campaign.values())
    for counts, hidden in by_campaign.values():
        check(counts, 10, hidden)
