"""Domain constants and settings for a greenhouse fleet: channels, model features, thresholds and time grids."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Maps the six sensor channels, in the order devices send them, to model feature names.
CHANNEL_TO_FEATURE = {
    "temp_ar": "temperatura_ar",
    "umid_ar": "umidade_ar",
    "temp_solo": "temperatura_solo",
    "umid_solo": "umidade_solo",
    "luz": "luminosidade",
    "co2": "qualidade_ar_ppm",
}
CHANNELS = tuple(CHANNEL_TO_FEATURE)
SOIL_CHANNEL = "umid_solo"
SOIL_FEATURE = CHANNEL_TO_FEATURE[SOIL_CHANNEL]

# Feature order used by the models.
FEATURES = (
    "temperatura_solo",
    "qualidade_ar_ppm",
    "temperatura_ar",
    "umidade_ar",
    "umidade_solo",
    "luminosidade",
)
LABEL = "target_irrigar"
IRRIGATION = "irrigacao"

# Each channel's unit in device payloads and on the monitoring dashboard.
PAYLOAD_UNITS = {
    "temp_ar": "C",
    "umid_ar": "%",
    "temp_solo": "C",
    "umid_solo": "%",
    "luz": "idx",
    "co2": "ppm",
}
DISPLAY_UNITS = {
    "temp_ar": "°C",
    "umid_ar": "%",
    "temp_solo": "°C",
    "umid_solo": "%",
    "luz": "",
    "co2": "ppm",
}

# Default fleet settings.
SOIL_THRESHOLD = 30.0
SOIL_THRESHOLD_RANGE = (5, 100)
MONITOR_MINUTES = 60
FALLBACK_MINUTES = (360, 1440)
TRAINING_MINUTES = 1440
PREDICTION_MINUTES = 30
READING_INTERVAL_SECONDS = 60
ALERTS_PER_HOUR = 10
RETENTION_DAYS = 365
CONFIDENCE_THRESHOLD = 0.75
SEED = 42


@dataclass(frozen=True)
class Grid:
    """Resampling settings: the time bucket width and the maximum number of rows to forward-fill."""

    bucket_seconds: int = 30
    fill_limit: int = 10

    def __post_init__(self) -> None:
        if self.bucket_seconds <= 0 or self.fill_limit < 0:
            raise ValueError(
                f"a grid needs a positive bucket width and a fill limit of 0 or more, got {self}"
            )

    @property
    def slice_seconds(self) -> int:
        """Time span of a series sorted by a single task: 2,880 buckets, or one day by default."""
        return 2880 * self.bucket_seconds


@dataclass(frozen=True)
class TrailingWindow:
    """A time window of length ``minutes`` ending at ``as_of``, inclusive of both bounds."""

    as_of: datetime
    minutes: int

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        if self.minutes <= 0:
            raise ValueError(
                f"a window needs a positive length, got {self.minutes} minutes"
            )

    @property
    def start(self) -> datetime:
        return self.as_of.astimezone(timezone.utc) - timedelta(minutes=self.minutes)

    @property
    def days(self) -> list[str]:
        """The UTC dates that overlap the window, in ISO format."""
        start_date = self.start.date()
        end_date = self.as_of.astimezone(timezone.utc).date()
        return [
            (start_date + timedelta(days=offset)).isoformat()
            for offset in range((end_date - start_date).days + 1)
        ]


@dataclass(frozen=True)
class MonitorSettings:
    """User settings for the monitoring dashboard. A missing or non-positive ``first_minutes`` defaults to one hour."""

    as_of: datetime
    first_minutes: int | None = MONITOR_MINUTES
    threshold: float = SOIL_THRESHOLD

    def __post_init__(self) -> None:
        min_threshold, max_threshold = SOIL_THRESHOLD_RANGE
        if not min_threshold <= self.threshold <= max_threshold:
            raise ValueError(
                f"the soil threshold must lie in {min_threshold}..{max_threshold}, got {self.threshold}"
            )
        if (self.first_minutes or 0) > max(FALLBACK_MINUTES):
            raise ValueError(
                f"the monitoring view covers at most {max(FALLBACK_MINUTES)} minutes"
            )

    @property
    def windows(self) -> list[TrailingWindow]:
        """The initial and fallback windows, tried in order until one contains a reading."""
        initial_minutes = (
            self.first_minutes
            if self.first_minutes and self.first_minutes > 0
            else MONITOR_MINUTES
        )
        return [
            TrailingWindow(self.as_of, minutes)
            for minutes in (initial_minutes, *FALLBACK_MINUTES)
        ]

    @property
    def widest(self) -> TrailingWindow:
        return max(self.windows, key=lambda window: window.minutes)


@dataclass(frozen=True)
class ControlLimits:
    """Device ventilation and irrigation thresholds. Irrigation starts well before the dashboard reports dry soil."""

    vent_temperature: float = 30.0
    vent_co2: float = 1200.0
    dry_moisture: float = 55.0
