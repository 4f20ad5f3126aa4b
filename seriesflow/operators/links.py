"""Integrity checks on the link tables that tie points and buildings to stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _problems(links: DataFrame, table: str, owner: str, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    distinct = links.select(F.col(owner).alias("owner_id"), "station_id").distinct()
    found = []
    for problem, reference, column in checks:
        key = "station_id" if column == "station_id" else "owner_id"
        ids = reference.select(F.col(column).alias(key)).distinct()
        found.append(
            distinct.join(ids, key, "left_anti").select(
                F.lit(table).alias("link_table"), "owner_id", "station_id", F.lit(problem).alias("problem")
            )
        )
    result = found[0]
    for frame in found[1:]:
        result = result.unionByName(frame)
    return result


def orphan_links(
    degree_day_points: DataFrame,
    building_stations: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    buildings: DataFrame,
) -> DataFrame:
    """Link rows naming a station, point or building that does not exist."""
    dd = _problems(
        degree_day_points, "degree_day_points", "point_id",
        [("missing_station", stations, "station_id"), ("missing_point", points, "point_id")],
    )
    bs = _problems(
        building_stations, "building_stations", "building_id",
        [("missing_station", stations, "station_id"), ("missing_building", buildings, "building_id")],
    )
    return dd.unionByName(bs)
