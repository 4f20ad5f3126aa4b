"""seriesflow: Spark jobs that collect weather-station series and keep derived series current.

The library turns a daily weather collection routine into DataFrame jobs that work on
every station, day and building at once:

* find the days missing from each station's history and plan API requests for them,
* flatten landed JSON responses into hourly readings in each station's local time,
* upsert readings into a narrow trend table partitioned by date,
* recompute heating and cooling degree days whose inputs changed,
* mirror station series into per-building alias points.

Operators live in :mod:`seriesflow.operators` and are pure functions from DataFrames to
DataFrames. :mod:`seriesflow.plans` wires them to tables on disk, and
:mod:`seriesflow.streaming` runs the same logic incrementally under Structured Streaming.
"""

from seriesflow.config import DEFAULT_AS_OF, Settings, WEATHER_METRICS

__all__ = ["DEFAULT_AS_OF", "Settings", "WEATHER_METRICS"]
