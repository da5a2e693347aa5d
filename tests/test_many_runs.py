"""Many run dates at once: exact signs, bars that move once, and run dates far apart."""

import datetime as dt
import random

import numpy as np

from crossline.operators.ingest import current_bars, parse_company_info
from crossline.operators.many_runs import ManyRuns
from crossline.operators.scan import Screener
from crossline.operators.sign_changes import NO_SIGN, gap_signs
from crossline.sources.tables import Tables

from .test_plans import plan_text


def test_signs_are_exact_for_any_close():
    dice = random.Random(2)
    for top in (3, 10 ** 9, 10 ** 18 - 1):
        rows = [[dice.choice([None, *[dice.randint(max(1, top - 2), top) for _ in range(9)]]) for _ in range(40)] for _ in range(20)]
        got = gap_signs(np.array([[c or 0 for c in r] for r in rows]), np.array([[int(c is not None) for c in r] for r in rows]), 2, 5)
        for row, signs in zip(rows, got):
            for i, sign in enumerate(signs):
                frame = row[max(0, i - 4):i + 1]
                gap = None if len(frame) < 5 or None in frame else 5 * sum(frame[-2:]) - 2 * sum(frame)
                assert sign == (NO_SIGN if gap is None else (gap > 0) - (gap < 0))


def test_run_dates_far_apart_equal_single_runs_without_copies_of_bars(spark, sf001):
    t = Tables(spark, sf001)
    days = [dt.date(2025, 7, 3), dt.date(2025, 7, 4), dt.date(2025, 10, 20)]
    found = ManyRuns(current_bars(t.daily_bars), parse_company_info(t.company_info), t.index_members, days).recent_union()
    assert "explode(sequence" not in plan_text(found)
    rows = found.collect()
    for day in days:
        single = Screener(current_bars(t.daily_bars), t.company_info, t.index_members, day).recent_union().collect()
        assert sorted(tuple(r)[1:] for r in rows if r[0] == day) == sorted(map(tuple, single)) != []
