"""A direct, loop-based statement of the detector, used to check the Spark version."""

import math
import statistics


def detect(values, baseline=60, current=10, lag=5, training=60, max_rel_sd=0.3, min_mean=5.0, memory=240):
    """Rows (position, hm, hsd, cm, csd, score, score_statistic, alarm) for one series."""
    out = []
    history = []
    for i, _ in enumerate(values):
        if i <= baseline + current:
            out.append((i, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, False))
            continue
        cur = values[i - current + 1 : i + 1]
        base = values[i - lag - baseline + 1 : i - lag + 1]
        hm, hsd = statistics.fmean(base), statistics.stdev(base)
        if hm == 0 and hsd == 0:
            out.append((i, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, False))
            continue
        cm, csd = statistics.fmean(cur), statistics.stdev(cur)
        gap = abs(cm - hm)
        score = (math.nan if gap == 0 else math.inf) if hsd == 0 else gap / hsd
        finite = [h for h in history if not math.isnan(h)]
        alarm = (
            i > baseline + current + training
            and hsd / hm < max_rel_sd
            and hm >= min_mean
            and not math.isnan(score)
            and bool(finite)
            and score > max(finite)
        )
        if alarm:
            out.append((i, hm, hsd, cm, csd, score, 0.0, True))
        else:
            history = (history + [score])[-memory:]
            out.append((i, hm, hsd, cm, csd, score, score, False))
    return out
