"""Column expressions shared by the operators. All of them run inside the JVM."""

from seriesflow.functions.clock import local_wall_clock, time_text, window_dates
from seriesflow.functions.numbers import first_number
from seriesflow.functions.zones import is_known_zone, known_zone_names

__all__ = [
    "first_number",
    "is_known_zone",
    "known_zone_names",
    "local_wall_clock",
    "time_text",
    "window_dates",
]
