"""Alerts for readings outside their sensor type's valid range or their crop's ideal range."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldframe.domain import ALERTS_PER_HOUR
from coldframe.functions.text import normalize_crop_name, trim
from coldframe.functions.timestamps import DAY, HOUR, period_number, utc_date
from coldframe.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter,
    copartition_by_slice,
)
from coldframe.operators.sequences import SLICE, aggregate_runs
from coldframe.sources.scratch import materialize

# Valid periods and seasons for a crop range, and the wildcard value for each.
PERIODS, ANY_PERIOD = ("dia", "noite"), "ambos"
SEASONS = ("verao", "outono", "inverno", "primavera")
ANY_SEASON = "todas"

_CROP_BOUNDS = (
    "valor_min_ideal",
    "valor_max_ideal",
    "valor_min_critico",
    "valor_max_critico",
)


def _breach_direction(min_col: str, max_col: str) -> Column:
    """Return 'below' or 'above', or null if the value is within bounds. Null bounds are ignored."""
    return F.expr(
        f"CASE WHEN valor < {min_col} THEN 'below' WHEN valor > {max_col} THEN 'above' END"
    )


def _with_plausible_range(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join readings to their sensor's valid range. Sensors with no out-of-range readings may be dropped.

    If ``ranges`` is too large to broadcast, it is first filtered using each sensor's min and max value, so only the
    readings of sensors with an out-of-range value may need a shuffle.
    """
    if fits_broadcast(ranges):
        return lookup_join(readings, ranges, "sensor_id")
    extremes = readings.groupBy("sensor_id").agg(
        F.min("valor").alias("lowest"), F.max("valor").alias("highest")
    )
    breached_ranges = ranges.join(extremes, "sensor_id").filter(
        "lowest < valor_esperado_min OR highest > valor_esperado_max"
    )
    breached_ranges = materialize(breached_ranges.select(*ranges.columns))
    candidates = (
        readings
        if fits_broadcast(breached_ranges)
        else prefilter(readings, breached_ranges, ["sensor_id"])
    )
    return lookup_join(candidates, breached_ranges, "sensor_id")


def range_alerts(
    readings: DataFrame,
    sensors: DataFrame,
    sensor_types: DataFrame,
    existing_alerts: DataFrame | None = None,
    max_per_hour: int = ALERTS_PER_HOUR,
) -> DataFrame:
    """Return alerts for the first ``max_per_hour`` out-of-range readings per sensor and clock hour.

    ``n_suppressed`` counts the readings over that limit. ``existing_alerts`` holds the ``leitura_id`` of earlier
    alerts, which are not raised again but count toward the hourly limit.
    """
    bounds = sensor_types.selectExpr(
        "id AS tipo_sensor_id",
        "valor_min AS valor_esperado_min",
        "valor_max AS valor_esperado_max",
    )
    ranges = lookup_join(sensors, bounds, "tipo_sensor_id").selectExpr(
        "id AS sensor_id", *bounds.columns
    )
    breaches = _with_plausible_range(readings, ranges).select(
        F.col("id").alias("leitura_id"),
        "sensor_id",
        F.col("timestamp_leitura").alias("timestamp_alerta"),
        period_number("timestamp_leitura", HOUR).alias("hour"),
        _breach_direction("valor_esperado_min", "valor_esperado_max").alias("side"),
        F.col("valor").alias("valor_lido"),
        *[
            F.col(name).try_cast("decimal(10,4)").alias(name)
            for name in ("valor_esperado_min", "valor_esperado_max")
        ],
    )
    breaches = materialize(breaches.filter("side IS NOT NULL"))
    if existing_alerts is None:
        breaches = breaches.withColumn("known", F.lit(False))
    else:
        breaches = breaches.join(
            existing_alerts.selectExpr("leitura_id", "TRUE AS known"),
            "leitura_id",
            "left",
        ).fillna(False)

    group_keys = ["sensor_id", "hour"]
    totals = breaches.groupBy(*group_keys).agg(
        F.count("*").alias("n_outside"), F.count_if("known").alias("n_known")
    )
    # A rank filter on a literal also runs before the shuffle, so a stuck sensor shuffles at most ten rows per task.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("timestamp_alerta", "leitura_id")
    )
    earliest = (
        breaches.filter("NOT known")
        .withColumn("place", row_number)
        .filter(F.col("place") <= max_per_hour)
    )
    new_alerts = earliest.join(totals, group_keys).filter(
        F.col("n_known") + F.col("place") <= max_per_hour
    )
    n_suppressed = F.greatest(F.col("n_outside") - max_per_hour, F.lit(0))
    return new_alerts.withColumn("n_suppressed", n_suppressed).drop(
        "hour", "known", "place", "n_outside", "n_known"
    )


def _range_lookup_key(
    crop: Column | str, period: Column | str, season: Column | str
) -> Column:
    return F.concat_ws(
        "/", F.col("tipo_sensor_id").cast("string"), period, season, crop
    ).alias("situation")


def _resolve_crop_ranges(ranges: DataFrame) -> DataFrame:
    """Select one range per crop, sensor type, period and season.

    Precedence goes to an explicit season, then an explicit period, then the highest id. A blank period or season is a
    wildcard. Ranges with an unknown period or season, or with a minimum above the maximum, never apply.
    """

    def normalize(name: str, wildcard: str) -> Column:
        return F.coalesce(
            F.nullif(F.translate(F.lower(trim(name)), "ã", "a"), F.lit("")),
            F.lit(wildcard),
        )

    def explode_wildcard(name: str, wildcard: str, values: tuple[str, ...]) -> Column:
        return F.explode(
            F.when(F.col(name) == wildcard, F.lit(list(values))).otherwise(
                F.array(name)
            )
        )

    expanded = (
        ranges.filter("valor_min_ideal <= valor_max_ideal")
        .withColumns(
            {
                "periodo": normalize("periodo", ANY_PERIOD),
                "estacao": normalize("estacao", ANY_SEASON),
            }
        )
        .withColumn("period", explode_wildcard("periodo", ANY_PERIOD, PERIODS))
        .withColumn("season", explode_wildcard("estacao", ANY_SEASON, SEASONS))
    )
    precedence = F.struct(
        F.col("estacao") != ANY_SEASON, F.col("periodo") != ANY_PERIOD, "id"
    )
    grouped = expanded.groupBy(
        _range_lookup_key(normalize_crop_name("tipo_cultura"), "period", "season")
    )
    return grouped.agg(
        F.max_by(F.struct(*_CROP_BOUNDS), precedence).alias("bounds")
    ).select("situation", "bounds.*")


def _local_period() -> Column:
    """Classify a reading as day (06:00 to 18:00) or night in local solar time, or UTC if the longitude is null."""
    day, night = PERIODS
    solar_seconds = F.expr(
        f"pmod(unix_seconds(timestamp_leitura) + nvl(double(longitude), 0) * {DAY // 360}, {DAY})"
    )
    return F.when(
        (solar_seconds >= 6 * HOUR) & (solar_seconds < 18 * HOUR), day
    ).otherwise(night)


def _local_season() -> Column:
    """Return a reading's season. Summer is June to August if the latitude is positive, else December to February."""
    months_into_summer = (
        F.month(utc_date("timestamp_leitura")) + F.expr("if(latitude > 0, 6, 0)")
    ) % 12
    return F.lit(list(SEASONS))[F.floor(months_into_summer / 3).cast("int")]


def build_crop_range_alerts(
    readings: DataFrame, sensors: DataFrame, greenhouses: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Build one alert per run of consecutive sensor readings that breach the crop's ideal range in the same direction.

    Each reading is checked against the range for its local period and season. Retries are deduplicated, keeping the
    last one. The first breach opens the alert, and the next reading that does not breach in that direction resolves it.
    Severity is 'critical' if any reading in the run breaches the critical bound, otherwise 'warning'. Readings with no
    applicable range are ignored.
    """
    sites = greenhouses.select(
        F.col("id").alias("estufa_id"),
        normalize_crop_name("tipo_cultura").alias("crop"),
        "latitude",
        "longitude",
    )
    sensor_sites = lookup_join(sensors, sites, "estufa_id").selectExpr(
        "id AS sensor_id", "tipo_sensor_id", *sites.columns
    )
    series = readings.select("id", "sensor_id", "timestamp_leitura", "valor")
    sliced, sensor_sites = copartition_by_slice(
        series, sensor_sites, "sensor_id", "timestamp_leitura"
    )
    window = Window.partitionBy("sensor_id", SLICE).orderBy("timestamp_leitura", "id")
    is_superseded = (
        F.lead("timestamp_leitura").over(window).eqNullSafe(F.col("timestamp_leitura"))
    )
    deduplicated = (
        sliced.withColumn("retried", is_superseded)
        .filter("NOT retried")
        .join(sensor_sites, ["sensor_id", SLICE])
    )
    keyed = deduplicated.select(
        "*", _range_lookup_key("crop", _local_period(), _local_season())
    )

    classified = lookup_join(
        keyed, materialize(_resolve_crop_ranges(ranges)), "situation"
    ).withColumns(
        {
            "side": F.coalesce(
                _breach_direction("valor_min_ideal", "valor_max_ideal"), F.lit("inside")
            ),
            "critical": F.isnotnull(
                _breach_direction("valor_min_critico", "valor_max_critico")
            ),
            "lowest": F.col("valor"),
            "highest": F.col("valor"),
        }
    )
    # Aggregate the first reading's columns separately; a struct would force another sort of all readings.
    first_reading_aggs = dict.fromkeys(
        ("id", "valor", "valor_min_ideal", "valor_max_ideal"),
        partial(F.min_by, ord="started_at"),
    )
    aggs = {"critical": F.max, "lowest": F.min, "highest": F.max, **first_reading_aggs}
    runs = aggregate_runs(
        classified,
        ["sensor_id", "estufa_id", "crop"],
        "timestamp_leitura",
        "side",
        aggs,
    )
    return runs.filter("side <> 'inside'").selectExpr(
        "id AS leitura_id",
        "sensor_id",
        "estufa_id",
        "crop",
        "side",
        "if(critical, 'critical', 'warning') AS severidade",
        "valor AS valor_lido",
        "valor_min_ideal AS valor_esperado_min",
        "valor_max_ideal AS valor_esperado_max",
        "if(side = 'below', lowest, highest) AS worst_value",
        "n_rows AS n_readings",
        "started_at AS timestamp_alerta",
        "next_at AS timestamp_resolucao",
        "if(next_at IS NULL, 'N', 'Y') AS resolvido",
    )


def with_suppression(
    alerts: DataFrame, max_per_hour: int = ALERTS_PER_HOUR
) -> DataFrame:
    """Add ``suppressed`` to materialized alerts: true after the first ``max_per_hour`` per sensor and clock hour."""
    window = Window.partitionBy("sensor_id", period_number("timestamp_alerta", HOUR))
    ranked = alerts.select(
        "leitura_id",
        F.row_number().over(window.orderBy("timestamp_alerta")).alias("place"),
    )
    within_limit = ranked.filter(F.col("place") <= max_per_hour)
    return alerts.join(within_limit, "leitura_id", "left").select(
        *alerts.columns, F.isnull("place").alias("suppressed")
    )
