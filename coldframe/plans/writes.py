"""Helpers for idempotent table writes that avoid full table scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.functions.timestamps import utc_date
from coldframe.operators.integrity import conform_to_schema
from coldframe.operators.sequences import assign_ids
from coldframe.sources.scratch import materialize
from coldframe.sources.table import Table


def _read_overlapping_rows(
    table: Table, df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the date partitions that ``df`` covers, filtered to its time range if the timestamp is a join key."""
    timestamp_col = table.spec.day_of
    if not timestamp_col:
        return table.read()
    days, time_filter = get_days_and_time_filter(df, timestamp_col)
    return (
        table.read(days).filter(time_filter)
        if timestamp_col in join_keys
        else table.read(days)
    )


def get_days_and_time_filter(
    df: DataFrame, timestamp_col: str
) -> tuple[list[str], Column]:
    """Return the distinct UTC dates in ``df`` and a min/max timestamp filter that can be pushed down to the scan."""
    min_micros = F.unix_micros(F.min(timestamp_col))
    max_micros = F.unix_micros(F.max(timestamp_col))
    days, *bounds = df.agg(
        F.collect_set(utc_date(timestamp_col).cast("string")), min_micros, max_micros
    ).first()
    return days, F.col(timestamp_col).between(
        *[F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds]
    )


def unseen(df: DataFrame, table: Table, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``join_keys`` are not in the table. Date partitions outside ``df`` are not searched."""
    if not table.exists():
        return df
    return df.join(
        _read_overlapping_rows(table, df, join_keys), list(join_keys), "left_anti"
    )


def merge_with_stored(updates_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per key in ``updates_df``, with each column's maximum across the updates and stored rows."""
    keys = list(table.spec.key)
    if table.exists():
        updates_df = materialize(updates_df)
        stored_df = _read_overlapping_rows(table, updates_df, keys).join(
            updates_df, keys, "left_semi"
        )
        updates_df = updates_df.unionByName(stored_df.select(*updates_df.columns))
    return updates_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in updates_df.columns if name not in keys]
    )


def get_max_id(table: Table, column: str = "id") -> int:
    """Return the highest id ever stored, or 0. Only rows after the last ``insert``'s high-water mark are scanned."""
    version = table.version()
    if version.mark is not None:
        candidate_ids, scan_df = [version.mark], table.read_after(version.marked)
    else:
        candidate_ids, scan_df = [], table.read() if table.exists() else None
    if scan_df is not None:
        candidate_ids += [
            max_id
            for max_id in scan_df.agg(F.max(column)).first()
            if max_id is not None
        ]
    return max(candidate_ids, default=0)


def insert(
    df: DataFrame, table: Table, order: Sequence[str], column: str = "id"
) -> tuple[DataFrame, int]:
    """Append a materialized DataFrame, conformed to the table schema, with new consecutive ids sorted by ``order``.

    Returns the written rows and the row count.
    """
    last_id = get_max_id(table, column)
    numbered_df, count = assign_ids(df, order, last_id, column)
    extra_cols = [field.name for field in table.spec.extras if field.name in df.columns]
    return (
        table.append(
            conform_to_schema(numbered_df, table.spec, keep=extra_cols),
            mark=last_id + count,
        ),
        count,
    )


def insert_unordered(
    df: DataFrame, table: Table, keys: Sequence[str], column: str = "id"
) -> tuple[DataFrame, int]:
    """Insert rows with no natural order. Ids are assigned in key hash order, since any single column may be skewed."""
    return insert(
        df.withColumn("_lot", F.xxhash64(*keys)), table, ["_lot", *keys], column
    )
