"""Constants of the weather collection domain, gathered in one frozen settings object."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# The twelve hourly weather metrics the collector requests, in request order, each with
# the point class its series is stored under.
WEATHER_METRICS: tuple[tuple[str, int], ...] = (
    ("precip", 10143),
    ("precipprob", 10144),
    ("temp", 13),
    ("feelslike", 10145),
    ("dew", 182),
    ("humidity", 97),
    ("pressure", 692),
    ("windspeed", 694),
    ("winddir", 695),
    ("cloudcover", 696),
    ("uvindex", 10146),
    ("visibility", 10147),
)

METRIC_NAMES: tuple[str, ...] = tuple(name for name, _ in WEATHER_METRICS)

# Extra field the API is asked for besides the metrics: the epoch second of each hour.
EPOCH_FIELD = "datetimeEpoch"

# Run time used when a job is not given one; jobs are reproducible for a fixed value.
DEFAULT_AS_OF = datetime(2026, 2, 1, 0, 0, 5)


@dataclass(frozen=True)
class Settings:
    """Tunable constants. Defaults are the values the collection routine has always used."""

    # Site that owns every weather-station point.
    weather_site_id: int = 140
    # Degree-day points of this class are cooling degree days; every other class heats.
    cooling_class_id: int = 622
    # Points of this class are meters that count energy up.
    energy_class_id: int = 1002
    # Point metadata id whose text holds a degree-day point's base temperature.
    base_temperature_metadata_id: int = 624
    # Point type of building points that receive copies of station series.
    alias_type_id: int = 7
    # Point type of a building's own sensors.
    sensor_type_id: int = 1
    # A station code is compared with this many leading characters of a point name.
    station_code_length: int = 4
    # Spark collation in which station codes and point names are compared, such as
    # UTF8_LCASE_RTRIM to ignore case and trailing spaces. None compares them exactly.
    name_collation: str | None = None
    # 1-based position where the metric part of a station point name starts.
    metric_name_start: int = 6
    # How far back the gap check looks.
    lookback_months: int = 6
    # Optional cap on API calls per run; None means no cap.
    max_calls: int | None = None
    # First number in free text: an optional sign, digits, an optional point and digits.
    number_pattern: str = r"-?[0-9]*[.]?[0-9]+"
    # Time of day stamped on daily derived values.
    daily_time_value: str = "00:00:00"
    # Include parameter of each API request.
    request_include: str = "hours"

    def metric_rows(self) -> list[tuple[str, int, int]]:
        """(metric, 1-based ordinal, class id) for each weather metric."""
        return [(name, i + 1, cls) for i, (name, cls) in enumerate(WEATHER_METRICS)]

    def request_elements(self) -> str:
        return ",".join(METRIC_NAMES + (EPOCH_FIELD,))


DEFAULT_SETTINGS = Settings()
