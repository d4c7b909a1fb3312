"""Full and incremental builds of the aligned table. Both produce the same result."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from coldframe.domain import CHANNELS, Grid
from coldframe.operators import incremental
from coldframe.operators.align import OBSERVATION_SCHEMA, forward_fill
from coldframe.operators.incremental import SERIES_DAY_KEY, seen
from coldframe.operators.sequences import WindowTransform
from coldframe.plans import views
from coldframe.sources.catalog import READINGS, TableSpec, fields
from coldframe.sources.scratch import materialize
from coldframe.sources.store import Store
from coldframe.sources.table import MissingTableError, get_distinct_days

BUCKET_FIELDS = fields(estufa_id="bigint", bucket_ts="timestamp")
BUCKET_KEY = ("estufa_id", "bucket_ts")
CHANNEL_TYPES = dict.fromkeys(CHANNELS, "double")


def bucket_table_spec(
    name: str, channels: Sequence[str], derived_types: Mapping[str, str]
) -> TableSpec:
    """Return the spec of a table keyed by greenhouse and bucket that stores observations and derived columns."""
    observation_fields = fields(
        **{seen(channel): OBSERVATION_SCHEMA for channel in channels}
    )
    return TableSpec(
        name,
        BUCKET_FIELDS + fields(**derived_types),
        observation_fields,
        BUCKET_KEY,
        day_of="bucket_ts",
    )


@dataclass(frozen=True)
class IncrementalSeries:
    """A time-bucketed table whose ``derived`` columns (name to type) depend on up to ``reach`` preceding rows."""

    name: str
    channels: Sequence[str]
    derived: Mapping[str, str]
    derive: WindowTransform
    reach: int
    grid: Grid

    @property
    def spec(self) -> TableSpec:
        return bucket_table_spec(self.name, self.channels, self.derived)

    @property
    def occupancy_spec(self) -> TableSpec:
        count_fields = fields(estufa_id="bigint", reading_date="date", n_rows="bigint")
        return TableSpec(
            f"{self.name}_occupancy", count_fields, key=tuple(SERIES_DAY_KEY)
        )

    def rebuild(
        self, store: Store, readings: DataFrame, mark: int | None = None
    ) -> DataFrame:
        """Rebuild the table from the given readings. The next merge recomputes the occupancy (daily row counts)."""
        occupancy = store.table(self.occupancy_spec)
        if occupancy.exists():
            occupancy.replace(occupancy.read().limit(0))
        return store.table(self.spec).replace(
            self._revise(self._observe(store, readings)).drop("change_type"), mark
        )

    def merge(
        self,
        store: Store,
        readings: DataFrame,
        on_change: Callable[[DataFrame], None] | None = None,
        mark: int | None = None,
    ) -> DataFrame:
        """Merge readings into the table and return the inserted and updated rows.

        Reads only the affected greenhouses' days within ``reach`` rows of the incoming data, and writes only changed
        rows. The merge is idempotent. Rows are committed last, after the occupancy table and any ``on_change`` writes,
        so retrying an interrupted merge detects the same changes.
        """
        table = store.table(self.spec)
        occupancy = store.table(self.occupancy_spec)
        incoming = self._observe(store, readings)
        existing = None
        if table.exists():
            if occupancy.read_or_empty().isEmpty():
                occupancy.replace(incremental.count_rows_per_day(table.read()))
            incoming = materialize(incoming)
            days = materialize(
                incremental.find_days_to_load(occupancy.read(), incoming, self.reach)
            )
            existing = incremental.with_reading_date(
                table.read(get_distinct_days(days, F.col("reading_date")))
            )
            # Unlike the inner join, the semi-join is pushed below the table's deduplication to the latest row version.
            existing = existing.join(days, SERIES_DAY_KEY, "left_semi").join(
                days, SERIES_DAY_KEY
            )
        merged = materialize(self._revise(incoming, existing))
        changes = merged.filter("change_type IN ('inserted', 'updated')")
        changes = changes.select(*BUCKET_KEY, "change_type", *self.derived)

        occupancy.upsert(incremental.count_rows_per_day(merged))
        if on_change:
            on_change(changes)
        table.upsert(merged.filter("change_type IS NOT NULL").drop("change_type"), mark)
        return changes

    def _observe(self, store: Store, readings: DataFrame) -> DataFrame:
        prepared = views.prepare_readings_for_alignment(
            store, readings, self.grid, self.channels
        )
        return incremental.build_observation_rows(prepared, self.grid, self.channels)

    def _revise(
        self, incoming: DataFrame, existing: DataFrame | None = None
    ) -> DataFrame:
        return incremental.merge_and_recompute(
            incoming, existing, self.grid, self.reach, self.derive, list(self.derived)
        )


def aligned_series_spec(grid: Grid = Grid()) -> IncrementalSeries:
    """Define the ``aligned`` series. Each non-default grid gets its own table, so grids are never mixed."""

    def fill_channels(df: DataFrame, window: WindowSpec) -> DataFrame:
        return forward_fill(
            incremental.with_channel_values(df, CHANNELS), window, grid.fill_limit
        )

    name = (
        "aligned"
        if grid == Grid()
        else f"aligned_{grid.bucket_seconds}s_fill{grid.fill_limit}"
    )
    return IncrementalSeries(
        name, CHANNELS, CHANNEL_TYPES, fill_channels, grid.fill_limit, grid
    )


def build_aligned_table(store: Store, grid: Grid = Grid()) -> DataFrame:
    """Rebuild the aligned table from the full history, recording the latest readings commit as its high-water mark."""
    views.warn_if_no_channels(store)
    series = aligned_series_spec(grid)
    source = store.table(READINGS)
    source_version = source.version().number
    return series.rebuild(store, source.read(), source_version).select(
        *series.spec.columns
    )


def refresh_aligned_table(
    store: Store,
    after: datetime | None = None,
    until: datetime | None = None,
    grid: Grid = Grid(),
) -> DataFrame:
    """Merge unprocessed readings into the aligned table and return the inserted and updated rows.

    Skips readings commits already processed by a build or an unbounded refresh. ``after`` and ``until`` filter the
    remaining readings by ingestion time; a null ``created_at`` is treated as earlier than any timestamp.
    """
    series = aligned_series_spec(grid)
    source = store.table(READINGS)
    table = store.table(series.spec)
    if after is not None and not table.exists():
        raise MissingTableError(
            f"there is no table {series.name} to bring up to date; build it first"
        )
    source_version = source.version().number
    readings = source.read(skip_until=table.version().mark or 0)
    if after is not None:
        readings = readings.filter(F.col("created_at") > after)
    if until is not None:
        readings = readings.filter(
            F.isnull("created_at") | (F.col("created_at") <= until)
        )
    return series.merge(
        store,
        readings,
        mark=source_version if after is None and until is None else None,
    )
