"""Forecast whether a greenhouse's soil will be dry hours ahead. One model covers all horizons, with horizon as a feature.

Soil cycles between drying and watering, often within one horizon, so current moisture and its trend are weak predictors.
The strongest predictor is where the target time falls in the greenhouse's own cycle of wet and dry spells.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from coldframe.domain import (
    FEATURES,
    LABEL,
    SOIL_CHANNEL,
    SOIL_FEATURE,
    SOIL_THRESHOLD,
    Grid,
)
from coldframe.functions.rules import needs_water
from coldframe.functions.timestamps import DAY, HOUR, add_hours, seconds_between
from coldframe.ml.dataset import conform_features
from coldframe.ml.fitting import ForestSize
from coldframe.ml.split import TEST_FRACTION, UnusableDatasetError
from coldframe.operators.align import forward_fill
from coldframe.operators.evaluation import OUTCOME_TOLERANCE_SECONDS
from coldframe.operators.joins import as_of_join
from coldframe.operators.sequences import (
    apply_with_lookback,
    aggregate_runs,
    slice_by_time,
)

HORIZON_HOURS = (1, 2, 6)
FORECAST_FEATURES = (*FEATURES, "soil_trend", "rhythm_margin", "horizonte_horas")
FORECAST_FOREST = ForestSize(n_trees=50, max_depth=6)

_SKILL_GROUP_COLUMNS = ("horizonte_horas", "has_rhythm")
_TREND_ROWS = 20
# Shorter spells are treated as noise, and a longer gap in the readings may hide the end of a spell.
_MIN_SPELL_SECONDS = 150
_MAX_GAP_SECONDS = 600
_CYCLE_LOOKBACK_SPELLS = 10


def build_point_in_time_features(history: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Build point-in-time features for each ``bucket_history`` row that has a soil moisture value.

    The result has the forward-filled features and ``soil_trend``, the rate of moisture change over the last twenty rows
    in points per hour. ``measured`` is the row's observed moisture, or null if it was forward-filled.
    """

    def fill_and_add_trend(df: DataFrame, window: WindowSpec) -> DataFrame:
        moisture_change = F.col(SOIL_CHANNEL) - F.lag(SOIL_CHANNEL, _TREND_ROWS).over(
            window
        )
        elapsed_hours = (
            seconds_between(F.lag("bucket_ts", _TREND_ROWS).over(window), "bucket_ts")
            / HOUR
        )
        filled = forward_fill(df, window, grid.fill_limit)
        return filled.withColumn(
            "soil_trend", F.coalesce(moisture_change / elapsed_hours, F.lit(0.0))
        )

    readings = history.withColumn("measured", F.col(SOIL_CHANNEL))
    features = apply_with_lookback(
        readings,
        ["estufa_id"],
        "bucket_ts",
        _TREND_ROWS + grid.fill_limit,
        fill_and_add_trend,
    )
    return conform_features(features).filter(F.isnotnull(SOIL_FEATURE))


def with_cycle_stats(
    features: DataFrame, threshold: float = SOIL_THRESHOLD
) -> DataFrame:
    """Add a ``rhythm`` struct to materialized point-in-time features, using only spells that had started by each row.

    ``wet`` and ``dry`` are the median durations in seconds of recent complete spells. ``turned_dry`` is a reference
    time at which the cycle goes from wet to dry. The struct is null if there are too few spells.
    """

    def add_median_durations(spells: DataFrame, window: WindowSpec) -> DataFrame:
        gap_seconds = seconds_between(F.lag("last_at").over(window), "started_at")
        is_start_observed = (F.lag("is_dry").over(window) != F.col("is_dry")) & (
            gap_seconds <= _MAX_GAP_SECONDS
        )
        previous_duration = F.when(
            F.col("seen_begin") & F.lag("seen_begin").over(window),
            seconds_between(F.lag("started_at").over(window), "started_at"),
        )
        with_durations = spells.withColumn("seen_begin", is_start_observed).withColumn(
            "previous_lasted", previous_duration
        )
        lookback_window = window.rowsBetween(1 - _CYCLE_LOOKBACK_SPELLS, 0)
        return with_durations.withColumns(
            {
                "wet": F.percentile(
                    F.expr("if(is_dry, previous_lasted, NULL)"), 0.5
                ).over(lookback_window),
                "dry": F.percentile(
                    F.expr("if(is_dry, NULL, previous_lasted)"), 0.5
                ).over(lookback_window),
            }
        )

    observations = features.filter("measured IS NOT NULL").withColumn(
        "is_dry", F.col("measured") < threshold
    )
    observations = slice_by_time(observations, "bucket_ts", DAY)
    spells = aggregate_runs(
        observations,
        ["estufa_id"],
        "bucket_ts",
        "is_dry",
        max_gap_seconds=_MAX_GAP_SECONDS,
    )
    spells = spells.filter(
        seconds_between("started_at", "last_at") >= _MIN_SPELL_SECONDS
    )
    spells = slice_by_time(spells, "started_at", DAY)
    cycle_stats = (
        apply_with_lookback(
            spells,
            ["estufa_id"],
            "started_at",
            _CYCLE_LOOKBACK_SPELLS + 1,
            add_median_durations,
        )
        .filter("seen_begin AND wet + dry IS NOT NULL")
        .selectExpr(
            "estufa_id",
            f"started_at + INTERVAL {_MIN_SPELL_SECONDS} SECOND AS observed_at",
            "struct(wet, dry, unix_seconds(started_at) - if(is_dry, 0, dry) AS turned_dry) AS valor",
        )
    )
    joined = as_of_join(features, cycle_stats, "estufa_id", "bucket_ts", DAY)
    return joined.drop("observed_at").withColumnRenamed("valor", "rhythm")


def build_forecast_inputs(
    features: DataFrame, horizons: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Expand each row from ``with_cycle_stats`` to one row per horizon, adding ``due_ts`` and ``rhythm_margin``.

    ``rhythm_margin`` is how far the target time ``due_ts`` lies inside an expected dry spell, as a fraction of the
    cycle. It is negative outside a dry spell, and -1 when ``has_rhythm`` is false.
    """
    if min(horizons) < 1:
        raise ValueError(f"horizons must be at least one hour, got {list(horizons)}")
    inputs = features.withColumn(
        "horizonte_horas", F.explode(F.lit(sorted(set(horizons))))
    )
    inputs = inputs.withColumn(
        "due_ts", add_hours("bucket_ts", F.col("horizonte_horas"))
    )
    wet_seconds = F.col("rhythm.wet")
    dry_seconds = F.col("rhythm.dry")
    since_wet_midpoint = F.pmod(
        F.unix_seconds("due_ts") - F.col("rhythm.turned_dry") + wet_seconds / 2,
        wet_seconds + dry_seconds,
    )
    margin = (
        dry_seconds / 2 - F.abs(since_wet_midpoint - (wet_seconds + dry_seconds) / 2)
    ) / (wet_seconds + dry_seconds)
    cycle_columns = {
        "rhythm_margin": F.coalesce(margin, F.lit(-1.0)),
        "has_rhythm": F.isnotnull("rhythm"),
    }
    return inputs.withColumns(cycle_columns).drop("measured", "rhythm")


def build_labelled_examples(
    features: DataFrame,
    horizons: Sequence[int] = HORIZON_HOURS,
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Label forecast inputs using the last moisture reading in the half hour before ``due_ts``. Drop unmatched rows."""
    observations = features.filter("measured IS NOT NULL").selectExpr(
        "estufa_id", "bucket_ts AS observed_at", "measured AS valor"
    )
    outcomes = as_of_join(
        build_forecast_inputs(features, horizons),
        observations,
        "estufa_id",
        "due_ts",
        OUTCOME_TOLERANCE_SECONDS,
    )
    labelled = outcomes.filter("valor IS NOT NULL").withColumn(
        LABEL, needs_water("valor", threshold)
    )
    return labelled.drop("observed_at", "valor")


def usable_features(train: DataFrame) -> list[str]:
    """Return the features with at least one non-null value. The model imputes their missing values with the median."""
    counts = train.agg(*[F.count(name) for name in FORECAST_FEATURES]).first()
    return [name for name, count in zip(FORECAST_FEATURES, counts) if count]


def split_by_time(
    examples: DataFrame, test_fraction: float = TEST_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split examples into train and test sets by ``due_ts``, holding out roughly the latest ``test_fraction``."""
    (cutoff,) = examples.agg(
        F.percentile_approx(F.unix_seconds("due_ts"), 1 - test_fraction)
    ).first()
    if cutoff is None:
        raise UnusableDatasetError(
            "no greenhouse has soil readings a whole horizon apart"
        )
    is_train = F.unix_seconds("due_ts") <= cutoff
    return examples.filter(is_train), examples.filter(~is_train)


def _forecast_methods(threshold: float) -> dict[str, Column]:
    """Return each forecast method's prediction expression for scored rows, simplest method first."""
    return {
        "no_change": needs_water(SOIL_FEATURE, threshold),
        "never_dry": F.lit(0),
        "model": F.col("pred"),
    }


def evaluate_forecast_skill(
    scored: DataFrame, threshold: float = SOIL_THRESHOLD
) -> DataFrame:
    """Compute each method's accuracy on scored test examples, grouped by horizon and ``has_rhythm``."""
    correct_by_method = {
        name: (prediction == F.col(LABEL)).cast("int")
        for name, prediction in _forecast_methods(threshold).items()
    }
    accuracies = [
        F.avg(is_correct).alias(f"{name}_accuracy")
        for name, is_correct in correct_by_method.items()
    ]
    return scored.groupBy(*_SKILL_GROUP_COLUMNS).agg(
        F.count("*").alias("n_tested"), *accuracies
    )


def answers(
    scored: DataFrame,
    skill_metrics: DataFrame,
    as_of: datetime,
    threshold: float = SOIL_THRESHOLD,
) -> DataFrame:
    """Predict each scored row using the most accurate method for its group in ``evaluate_forecast_skill``.

    Ties go to the simplest method. ``answered_by`` is the method's name, or 'stale' with a null prediction if ``due_ts``
    is at or before ``as_of``. ``accuracy`` is the selected method's test accuracy, which is slightly optimistic because
    it is the best of three. Only the model outputs a probability.
    """
    methods = _forecast_methods(threshold)
    best_accuracy = F.greatest(*[f"{name}_accuracy" for name in methods])
    best_methods = [
        F.when(F.col(f"{name}_accuracy").eqNullSafe(best_accuracy), name)
        for name in methods
    ]
    # Safe to broadcast: the skill metrics have at most two rows per horizon.
    forecasts = scored.join(
        F.broadcast(skill_metrics), list(_SKILL_GROUP_COLUMNS), "left"
    )
    forecasts = forecasts.withColumn(
        "answered_by",
        F.coalesce(F.when(F.col("due_ts") <= as_of, "stale"), *best_methods),
    )
    return forecasts.withColumns(
        {
            "pred": F.coalesce(
                *[
                    F.when(F.col("answered_by") == name, prediction)
                    for name, prediction in methods.items()
                ]
            ),
            "proba_irrigar": F.when(
                F.col("answered_by") == "model", F.col("proba_irrigar")
            ),
            "accuracy": F.when(F.col("answered_by") != "stale", best_accuracy),
        }
    )
