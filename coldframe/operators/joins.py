"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldframe.functions.timestamps import HOUR, seconds_between
from coldframe.operators.sequences import (
    SLICE,
    quantile_cuts,
    slice_at_cuts,
    slice_by_time,
    cumulative_window,
)
from coldframe.session import get_shuffle_partitions
from coldframe.sources.files import is_input_within_size

_HOT_KEY_SAMPLE = 0.01
_FEWEST_SIGHTINGS = 4
_MOST_HOT_KEYS = 1000
_SALTS_PER_PARTITION = 16
_SALTS_PER_SLICE = 4
_FILTER_SLOTS = 1 << 21


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(dimension: DataFrame) -> bool:
    """Return whether the dimension's input files fit within the session's broadcast threshold."""
    return is_input_within_size(
        dimension, _get_broadcast_threshold(dimension.sparkSession)
    )


def _salts_per_key(facts: DataFrame, on: str) -> Column:
    """Estimate how many salt buckets each key needs so that each bucket is a small fraction of a partition."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    sampled = facts.select(on).sample(_HOT_KEY_SAMPLE, seed=0).dropna()
    counts = dict(
        sampled.rollup(on)
        .count()
        .orderBy(F.desc("count"))
        .limit(_MOST_HOT_KEYS)
        .collect()
    )
    total = counts.pop(None, 0)
    skew_threshold = max(total / max_salts, _FEWEST_SIGHTINGS)
    hot_key_salts = {
        key: min(math.ceil(max_salts * count / total), count)
        for key, count in counts.items()
        if count > skew_threshold
    }
    # Null keys never match, so they can be salted at no cost.
    n_salts = F.when(F.isnull(on), max_salts)
    if hot_key_salts:
        n_salts = n_salts.when(
            F.col(on).isin(list(hot_key_salts)),
            F.create_map(*map(F.lit, chain(*hot_key_salts.items())))[F.col(on)],
        )
    return n_salts.otherwise(1)


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    how: str = "inner",
    spread: Sequence[str] = ("id",),
) -> DataFrame:
    """Join facts to a dimension on a numeric or string key. The dimension must be no larger than its input files.

    The dimension is broadcast if those files fit within the session's broadcast threshold. Otherwise hot keys are
    salted: their fact rows are distributed by a hash of the ``spread`` columns, and their dimension rows are replicated
    for each salt. Hot keys are detected by sampling, which affects only partition balance, never the result. Pass an
    empty ``spread`` to skip sampling and salting when the facts are already reduced to a few rows per key.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), on, how)
    if not spread:
        return facts.join(dimension, on, how)
    n_salts = _salts_per_key(facts, on)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread), n_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(salted_dimension, [on, "_salt"], how).drop("_salt")


def copartition_by_slice(
    series: DataFrame, dimension: DataFrame, on: str, time_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the series repartitioned by key and ``SLICE``, and the dimension replicated for each slice.

    A join on those two columns and every window within a slice then reuse the same shuffle. A key that would fill over
    a quarter of a partition is split at time quantiles. Other keys stay in one slice and need no boundary handling.
    """
    cuts = quantile_cuts(series, time_column)
    is_hot_key = _salts_per_key(series, on) > _SALTS_PER_SLICE
    slices = F.sequence(F.lit(0), F.when(is_hot_key, len(cuts)).otherwise(0))
    sliced = slice_at_cuts(series, time_column, cuts, is_hot_key).repartition(on, SLICE)
    return sliced, dimension.withColumn(SLICE, F.explode(slices)).hint("merge")


def _with_hash_slot(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add ``_slot`` without shuffling the facts. A null slot guarantees that the row has no match in ``lookup``.

    The lookup keys are hashed into a fixed number of slots, so the broadcast size is bounded regardless of cardinality.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(_FILTER_SLOTS))
    keys = lookup.select(
        *[F.col(name).cast(facts.schema[name].dataType) for name in on]
    )
    return facts.join(
        F.broadcast(keys.select(slot.alias("_slot")).distinct()),
        slot == F.col("_slot"),
        "left",
    )


def prefilter(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], unless: Column | None = None
) -> DataFrame:
    """Drop most facts with no match in ``lookup`` before an exact join. Rows satisfying ``unless`` are always kept."""
    keep_condition = (
        F.isnotnull("_slot") if unless is None else F.isnotnull("_slot") | unless
    )
    return _with_hash_slot(facts, lookup, on).filter(keep_condition).drop("_slot")


def sparse_join(
    facts: DataFrame, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'left_anti' join on wide facts with few matches. Facts are read twice; most aren't shuffled."""
    hashed_facts = _with_hash_slot(facts, lookup, [on])
    joined = (
        hashed_facts.filter("_slot IS NOT NULL").drop("_slot").join(lookup, on, how)
    )
    return joined.unionByName(
        hashed_facts.filter("_slot IS NULL").drop("_slot"), allowMissingColumns=True
    )


def as_of_join(
    probes: DataFrame,
    observations: DataFrame,
    key: str,
    at: str,
    tolerance_seconds: int,
    cuts: Sequence[float] = (),
) -> DataFrame:
    """Join each probe row to its key's latest observation in the ``tolerance_seconds`` up to ``at``, bounds inclusive.

    ``observations`` has one ``valor`` per key and ``observed_at``; both columns are added to the probes, null if there
    is no match. To avoid a range join, both inputs are unioned and sorted within slices of at most an hour, split
    further at ``cuts``. The last observation from preceding slices is carried forward into each slice.
    """
    sliced_probes = slice_by_time(probes, at, HOUR, cuts)
    sliced_observations = slice_by_time(
        observations.select(key, "observed_at", "valor"), "observed_at", HOUR, cuts
    )
    timeline = sliced_probes.unionByName(sliced_observations, allowMissingColumns=True)

    is_probe = F.isnull("observed_at")
    last_observation = F.last(
        F.when(~is_probe, F.struct("observed_at", "valor")), ignorenulls=True
    )
    last_per_slice = timeline.groupBy(key, SLICE).agg(
        F.max("observed_at").alias("observed_at"),
        F.max_by("valor", "observed_at").alias("valor"),
    )
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = last_per_slice.select(
        key, SLICE, last_observation.over(preceding_slices).alias("_point")
    )
    carryover = carryover.filter("_point IS NOT NULL").select(key, SLICE, "_point.*")

    slice_window = cumulative_window(
        Window.partitionBy(key, SLICE).orderBy(F.coalesce("observed_at", at), is_probe)
    )
    forward_filled = timeline.unionByName(
        carryover, allowMissingColumns=True
    ).withColumn("_point", last_observation.over(slice_window))
    match_within_tolerance = F.when(
        seconds_between("_point.observed_at", at) <= tolerance_seconds, F.col("_point")
    )
    return (
        forward_filled.filter(is_probe)
        .withColumn("_point", match_within_tolerance)
        .select(*probes.columns, "_point.*")
    )
