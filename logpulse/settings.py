"""Detector settings.

The defaults are the detector's published behaviour: a 60-minute baseline that lags the
current minute by 5 positions, a 10-minute current window, 60 further minutes of training
before alarms may fire, a stability gate of 0.3 on the baseline's relative standard
deviation, a volume gate of 5 requests per minute, and a memory of 240 accepted scores.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorSettings:
    baseline_size: int = 60
    current_size: int = 10
    baseline_lag: int = 5
    training_size: int = 60
    max_relative_sd: float = 0.3
    min_baseline_mean: float = 5.0
    score_memory: int = 240

    @property
    def warmup_end(self) -> int:
        """Last position of the warm-up: statistics are zero up to and including it."""
        return self.baseline_size + self.current_size

    @property
    def training_end(self) -> int:
        """Last position of the training period: no alarm fires up to and including it."""
        return self.baseline_size + self.current_size + self.training_size

    @property
    def baseline_first_offset(self) -> int:
        """Offset of the oldest baseline value from the current position (64 by default)."""
        return self.baseline_lag + self.baseline_size - 1

    @property
    def reach(self) -> int:
        """Counts after which a silent series has no score any more, and positions until all periods are over."""
        return max(self.current_size, self.baseline_first_offset + 1, self.training_end + 1)


DEFAULT_SETTINGS = DetectorSettings()
