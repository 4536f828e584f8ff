"""Map stations to markets and local utilities, and audit bounding box coverage and overlap."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoload.functions.evaluation import evaluate_once
from thermoload.functions.geo import (
    IS_IN_BOX,
    HAS_VALID_COORDINATES,
    IS_VALID_BOX,
    great_circle_km,
)
from thermoload.functions.markets import (
    MARKETS,
    UNMAPPED,
    Market,
    energy_region,
    market_boxes,
)
from thermoload.operators import regional
from thermoload.operators.containment import assign_areas
from thermoload.operators.joins import lookup_join
from thermoload.operators.proximity import nearest_stations
from thermoload.operators.quality import STUDY_START
from thermoload.operators.stations import current_positions, station_locations


def map_stations_to_markets(
    weather: DataFrame, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Assign each station location to a market, or to 'OTHER' if no market contains it."""
    return station_locations(weather).select(
        "station",
        "latitude",
        "longitude",
        energy_region(markets).alias("energy_region"),
        "observations",
    )


def find_unmapped_near_markets(
    locations: DataFrame, max_km: float = 300, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Return unmapped station locations within ``max_km`` of a market.

    ``locations`` is the output of :func:`map_stations_to_markets`.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")

    def distance_to_box(box: Column) -> Column:
        edge_lat = F.least(F.greatest(latitude, box["lat_min"]), box["lat_max"])
        edge_lon = F.least(F.greatest(longitude, box["lon_min"]), box["lon_max"])
        distance_km = great_circle_km(latitude, longitude, edge_lat, edge_lon)
        return F.struct(
            distance_km.alias("km"), box["position"], box["code"].alias("code")
        )

    nearest = F.array_min(F.transform(market_boxes(markets), distance_to_box))
    return (
        locations.filter(F.col("energy_region") == UNMAPPED)
        .filter(HAS_VALID_COORDINATES)
        .withColumn("nearest", evaluate_once(nearest))
        .filter(F.col("nearest.km") <= max_km)
        .selectExpr(
            "station",
            "latitude",
            "longitude",
            "nearest.code AS nearest_region",
            "nearest.km AS distance_km",
            "observations",
        )
    )


def box_overlap(locations: DataFrame, markets: Sequence[Market] = MARKETS) -> DataFrame:
    """Count the stations and observations in each market's bounding box by assigned market."""
    overlap_counts = (
        locations.select("*", F.inline(market_boxes(markets)))
        .filter(IS_IN_BOX)
        .groupBy(
            F.col("code").alias("box_region"),
            F.col("energy_region").alias("assigned_region"),
        )
        .agg(
            F.count_distinct("station").alias("station_count"),
            F.sum("observations").alias("observations"),
        )
    )
    box_total = F.sum("observations").over(Window.partitionBy("box_region"))
    return overlap_counts.withColumn("share_of_box", F.col("observations") / box_total)


def map_stations_to_areas(weather: DataFrame, boxes: DataFrame) -> DataFrame:
    """Assign each station location to a local utility's service area."""
    return assign_areas(station_locations(weather).drop("observations"), boxes)


def area_daily_weather(
    silver_weather: DataFrame, boxes: DataFrame, since: dt.date = STUDY_START
) -> DataFrame:
    """Aggregate daily weather per local utility, with the utility's code in ``energy_region``.

    Uses the same aggregation as market weather. The spatial join runs only on distinct
    coordinates, and its result serves as a lookup table for the observations.
    """
    join_keys = ["latitude", "longitude"]
    locations = (
        silver_weather.filter(F.col("date") >= since).select(*join_keys).distinct()
    )
    matched_locations = assign_areas(locations, boxes).filter("matching_boxes > 0")
    zone_lookup = matched_locations.select(
        *join_keys, F.col("region_code").alias("zone")
    )
    readings = lookup_join(
        regional.dated_readings(silver_weather, since), zone_lookup, join_keys
    )
    weather = regional.zone_weather(regional.pre_aggregate_readings(readings))
    return weather.withColumnRenamed("zone", "energy_region")


def area_nearest_stations(
    weather: DataFrame, boxes: DataFrame, num_stations: int = 5, max_km: float = 100
) -> DataFrame:
    """Return the ``num_stations`` nearest stations within ``max_km`` of each box's center."""
    box_centers = (
        boxes.filter(IS_VALID_BOX)
        .filter(
            "lat_min >= -90 AND lat_max <= 90 AND lon_min >= -180 AND lon_max <= 180"
        )
        .selectExpr(
            "box_id",
            "region_code",
            "(lat_min + lat_max) / 2 AS latitude",
            "(lon_min + lon_max) / 2 AS longitude",
        )
    )
    return nearest_stations(
        box_centers, current_positions(weather), num_stations, max_km
    )
