"""The detector on generated series that isolate its gates, feedback and memory."""

import math
import random

import numpy as np
import pytest

from logpulse.operators import detect
from tests.detector_reference import detect as reference


def alt(i):
    return 19 + 2 * (i % 2)


N = 500
CASES = {
    "steady": ([alt(i) for i in range(N)], []),
    "surge": ([alt(i) + 20 * (i >= 200) for i in range(N)], list(range(200, 212))),
    "outage": ([alt(i) * (i < 200) for i in range(N)], list(range(200, 209))),
    "early": ([alt(i) + 20 * (i >= 100) for i in range(N)], []),
    "edge": ([alt(i) + 20 * (i >= 130) for i in range(N)], list(range(131, 142))),
    "quiet": ([(4 + i % 2) * (i < 200) for i in range(N)], []),
    "noisy": ([10 + 20 * (i % 2) + 20 * (i >= 200) for i in range(N)], []),
    "late": ([20 * (i >= 200) for i in range(N)], []),
    "flat": ([10] * N, []),
    "flat_step": ([10 + 20 * (i >= 200) for i in range(N)], []),
    "twice": ([alt(i) + 10 * (i in (200, 300)) for i in range(N)], list(range(200, 265)) + list(range(300, 365))),
    "remember": ([alt(i) + 30 * (i == 100) + 5 * (i == 300) for i in range(N)], []),
    "forget": ([alt(i) + 30 * (i == 100) + 5 * (i == 420) for i in range(N)], list(range(420, 485))),
}


def grid(spark, series):
    rows = [
        (key, f"2024{p:08d}", p, v, sum(values))
        for key, values in series.items()
        for p, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "series_key string, bucket string, position bigint, n bigint, series_total bigint")


@pytest.fixture(scope="module")
def scored(spark):
    rows = detect.score_grid(grid(spark, {k: v for k, (v, _) in CASES.items()})).collect()
    out = {}
    for r in rows:
        out.setdefault(r.series_key, []).append(r)
    return {k: sorted(v, key=lambda r: r.position) for k, v in out.items()}


@pytest.mark.parametrize("case", list(CASES))
def test_alarm_positions(scored, case):
    assert [r.position for r in scored[case] if r.alarm] == CASES[case][1]


@pytest.mark.parametrize("case", list(CASES))
def test_matches_loop_reference(scored, case):
    expected = reference(CASES[case][0])
    for row, ref in zip(scored[case], expected):
        got = (row.position, row.historical_mean, row.historical_sd, row.current_mean, row.current_sd,
               row.score, row.score_statistic, row.alarm)
        for a, b in zip(got, ref):
            if isinstance(b, float) and math.isnan(b):
                assert math.isnan(a), (case, row.position)
            else:
                assert a == pytest.approx(b, rel=1e-12, abs=1e-12), (case, row.position, got, ref)


def test_pinned_scores(scored):
    assert scored["surge"][200].score == pytest.approx(1.983263, abs=1e-6)
    assert scored["surge"][212].score == pytest.approx(2.501262, abs=1e-6)
    assert scored["outage"][200].score == pytest.approx(1.884100, abs=1e-6)
    assert scored["late"][204].score == 0.0
    assert scored["late"][205].score == pytest.approx(4.518481, abs=1e-6)
    assert math.isnan(scored["flat"][71].score)
    assert math.isinf(scored["flat_step"][200].score)


def test_warm_up_and_alarm_rows(scored):
    for rows in scored.values():
        assert all(r.score == 0 and not r.alarm for r in rows if r.position <= 70)
        assert all(r.position > 130 and r.score_statistic == 0 for r in rows if r.alarm)
        assert all(r.value == float(v) for r, v in zip(rows, CASES[rows[0].series_key][0]))


def test_random_series_match_the_reference(spark):
    rng = random.Random(7)
    series = {}
    for k in range(6):
        base = rng.randint(5, 40)
        values = [max(0, int(rng.gauss(base, base * 0.1))) for _ in range(400)]
        for _ in range(rng.randint(0, 4)):
            start = rng.randint(130, 380)
            for p in range(start, min(400, start + rng.randint(1, 20))):
                values[p] = values[p] * rng.choice([0, 2, 3])
        series[f"s{k}"] = values
    rows = detect.score_grid(grid(spark, series)).collect()
    for key, values in series.items():
        got = sorted((r for r in rows if r.series_key == key), key=lambda r: r.position)
        expected = reference(values)
        assert [r.alarm for r in got] == [e[7] for e in expected], key


def test_threshold_fold_evicts_the_oldest_accepted_score():
    alarms, thresholds = detect.threshold_fold(np.array([5.0, 1.0, 1.0, 3.0]), np.ones(4, dtype=bool), memory=2)
    assert alarms.tolist() == [False, False, False, True]
    assert math.isnan(thresholds[0]) and thresholds[1:].tolist() == [5.0, 5.0, 1.0]


def test_threshold_fold_nan_takes_a_slot_but_never_counts():
    scores = np.array([1.0, np.nan, np.nan, 0.5, 2.0])
    alarms, thresholds = detect.threshold_fold(scores, np.ones(5, dtype=bool), memory=2)
    assert alarms.tolist() == [False, False, False, False, True]
    assert math.isnan(thresholds[3]) and thresholds[4] == 0.5


def test_alarms_do_not_join_the_history():
    scores = np.array([1.0, 3.0, 2.0, 1.0])
    alarms, thresholds = detect.threshold_fold(scores, np.ones(4, dtype=bool), memory=240)
    assert alarms.tolist() == [False, True, True, False]
    assert thresholds[1:].tolist() == [1.0, 1.0, 1.0]
