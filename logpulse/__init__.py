"""logpulse: traffic-anomaly detection over web access logs, built on Spark DataFrames.

The library turns raw access-log lines into per-minute request counts for every
(endpoint, status) series, scores each series against its own recent history, and
raises alarms with a threshold that adapts to the series' earlier, non-alarm scores.
Around that core sit the companion jobs: decoding the detector's JSON point feed,
turning points into metric-store lines, the metric store's retention rollups, the
dashboard's band and annotation queries, and a fixed-width quote-file loader.

Every function takes and returns DataFrames, so plans stay lazy and Catalyst
optimises them end to end. Entry points that read tables take the folder that
holds them as an argument.
"""

from logpulse.settings import DetectorSettings

__all__ = ["DetectorSettings"]
