"""Apply load scripts to the greenhouse and sensor tables, with the same result as row-by-row execution."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.functions.text import normalize_code
from coldframe.operators.graph import connected_components
from coldframe.operators.integrity import conform_to_schema, violations
from coldframe.operators.joins import lookup_join
from coldframe.operators.registry import resolve_sensor_type
from coldframe.session import get_shuffle_partitions
from coldframe.sources.catalog import GREENHOUSES, SENSOR_TYPES, SENSORS, TableSpec
from coldframe.sources.scratch import materialize

UPDATABLE = ("nome", "localizacao")

# Staged sensors reference their type by code, so that column reuses the constraints of the type table's code column.
STAGED_SENSOR_RULES = (
    *SENSORS.fields,
    *[
        replace(field, name="tipo_codigo")
        for field in SENSOR_TYPES.fields
        if field.name == "codigo"
    ],
)

# Approximate number of claims per conflict group that a task resolves in one pass.
REPLAY_ROWS = 200_000


@dataclass(frozen=True)
class LoadResult:
    """The table after a load, and every staged row with its ``outcome`` and any rejection ``reasons``."""

    table: DataFrame
    outcomes: DataFrame


def _violation_messages(df: DataFrame, spec: TableSpec) -> Column:
    return F.transform(
        violations(df, spec.fields),
        lambda error: F.concat_ws(": ", error.column_name, error.rule),
    )


def upsert_greenhouses(existing: DataFrame, staged: DataFrame) -> LoadResult:
    """Insert new greenhouses and update only the name and location of existing ones.

    For each id, those two columns come from the last valid staged row. The other columns come from the existing row,
    or from the first valid staged row if the id is new.
    """
    validated = staged.withColumn("reasons", _violation_messages(staged, GREENHOUSES))
    valid = conform_to_schema(
        validated.filter("size(reasons) = 0"), GREENHOUSES, keep=["seq"]
    )
    row_struct = F.struct(*GREENHOUSES.columns)
    changes = valid.groupBy("id").agg(
        F.min("seq").alias("seq"),
        F.min_by(row_struct, "seq").alias("first_row"),
        F.max_by(F.struct(*UPDATABLE), "seq").alias("last_row"),
    )
    merged = existing.select("id", row_struct.alias("stored_row")).join(
        changes, "id", "full"
    )
    table = merged.selectExpr(
        "coalesce(stored_row, first_row) AS kept", "last_row"
    ).select("kept.*", "last_row")
    table = table.withColumns(
        {name: F.coalesce(f"last_row.{name}", name) for name in UPDATABLE}
    ).drop("last_row")

    inserts = merged.filter("stored_row IS NULL").selectExpr(
        "seq", "'inserted' AS outcome"
    )
    outcome = F.expr("if(size(reasons) > 0, 'refused', coalesce(outcome, 'updated'))")
    return LoadResult(
        table, validated.join(inserts, "seq", "left").withColumn("outcome", outcome)
    )


def conform_sensors(staged: DataFrame, sensor_types: DataFrame) -> DataFrame:
    """Conform staged sensors to the registry schema, with ``seq`` first. No rows are validated or dropped."""
    return conform_to_schema(
        resolve_sensor_type(staged, sensor_types), SENSORS, keep=["seq"]
    )


def insert_sensors(
    existing: DataFrame,
    staged: DataFrame,
    sensor_types: DataFrame,
    greenhouses: DataFrame,
) -> LoadResult:
    """Insert valid staged sensors in order, skipping ids and codes already in use. Existing rows are never updated."""
    greenhouse_ids = greenhouses.selectExpr("id AS estufa_id", "TRUE AS _housed")
    resolved = lookup_join(
        resolve_sensor_type(staged, sensor_types),
        greenhouse_ids,
        "estufa_id",
        "left",
        spread=["seq"],
    )
    fk_errors = F.expr(
        """array_compact(array(
            if(tipo_sensor_id IS NULL, 'tipo_codigo: unknown', NULL),
            if(estufa_id IS NOT NULL AND _housed IS NULL, 'estufa_id: unknown', NULL)))"""
    )
    validated = materialize(
        resolved.withColumn(
            "reasons", F.concat(_violation_messages(staged, SENSORS), fk_errors)
        )
    )

    valid = conform_to_schema(
        validated.filter("size(reasons) = 0"), SENSORS, keep=["seq"]
    )
    code = normalize_code("codigo_sensor").alias("code")
    accepted = resolve_claims(
        _filter_unblocked_claims(
            valid.select("seq", "id", code), existing.select("id", code)
        )
    )

    table = existing.unionByName(valid.join(accepted, "seq", "left_semi").drop("seq"))
    outcome = F.expr("if(size(reasons) > 0, 'refused', coalesce(outcome, 'skipped'))")
    outcomes = validated.join(
        accepted.selectExpr("seq", "'inserted' AS outcome"), "seq", "left"
    )
    return LoadResult(
        table, outcomes.select(*staged.columns, "reasons", outcome.alias("outcome"))
    )


def _filter_unblocked_claims(claims: DataFrame, used_keys: DataFrame) -> DataFrame:
    unblocked = claims
    for key in ("id", "code"):
        unblocked = lookup_join(
            unblocked, used_keys.select(key), key, "left_anti", spread=["seq"]
        )
    return unblocked.select(*claims.columns)


def _get_earliest_seq(claims: DataFrame, key: str) -> DataFrame:
    return claims.groupBy(key).agg(F.min("seq").alias("earliest"))


def _filter_uncontested_claims(claims: DataFrame) -> DataFrame:
    """Return the claims that are the earliest for both their id and their code."""
    uncontested = _get_earliest_seq(claims, "id").join(
        _get_earliest_seq(claims, "code"), "earliest"
    )
    return uncontested.withColumnRenamed("earliest", "seq")


def _with_conflict_group(claims: DataFrame) -> DataFrame:
    """Add ``tangle``, the conflict group id: one per connected component of claims linked by a shared id or code."""
    by_id, by_code = (
        lookup_join(claims, _get_earliest_seq(claims, key), key, spread=["seq"])
        for key in ("id", "code")
    )
    roots = connected_components(
        by_id.unionByName(by_code).select("seq", "earliest")
    ).toDF("seq", "root")
    return claims.join(roots, "seq", "left").select(
        *claims.columns, F.coalesce("root", "seq").alias("tangle")
    )


def _take_earliest_claims(
    claims: DataFrame, max_rows: int, max_group_size: int
) -> DataFrame:
    """Return each conflict group's earliest claims, up to about ``max_rows``. Later claims cannot affect them."""
    fraction = max_rows / max_group_size
    cutoff_seq = F.when(
        F.count("*") > max_rows,
        F.percentile_approx("seq", fraction, math.ceil(4 / fraction)),
    ).otherwise(F.max("seq"))
    cutoffs = claims.groupBy("tangle").agg(cutoff_seq.alias("last"))
    return (
        lookup_join(claims, cutoffs, "tangle", spread=["seq"])
        .filter("seq <= last")
        .select(*claims.columns)
    )


def _resolve_claims_sequentially(claims: DataFrame) -> DataFrame:
    """Return the claims accepted by replaying each conflict group in order. Groups are independent and run in parallel."""

    def filter_accepted_claims(batches):
        current_group = None
        used_ids = set()
        used_codes = set()
        for batch in batches:
            accepted_mask = []
            for group, sensor_id, code in zip(
                *[batch[name].to_pylist() for name in ("tangle", "id", "code")]
            ):
                if group != current_group:
                    current_group = group
                    used_ids = set()
                    used_codes = set()
                accepted_mask.append(
                    sensor_id not in used_ids and code not in used_codes
                )
                if accepted_mask[-1]:
                    used_ids.add(sensor_id)
                    used_codes.add(code)
            yield batch.filter(accepted_mask)

    partitioned = claims.repartition(
        get_shuffle_partitions(claims.sparkSession), "tangle"
    ).sortWithinPartitions("tangle", "seq")
    return partitioned.mapInArrow(filter_accepted_claims, claims.schema).drop("tangle")


def resolve_claims(claims: DataFrame, replay_rows: int = REPLAY_ROWS) -> DataFrame:
    """Return the claims (seq, id, code) accepted when each, in ``seq`` order, requires an unused id and an unused code.

    Accepting uncontested claims and dropping those they block resolves most of the input. A rejected claim blocks
    nothing, so the remaining outcomes can depend on chains of earlier claims. These are split into conflict groups and
    replayed in parallel. Groups larger than ``replay_rows`` take multiple passes to bound the state held by each task.
    """
    claims = materialize(claims)
    accepted = [materialize(_filter_uncontested_claims(claims))]
    pending = materialize(_filter_unblocked_claims(claims, accepted[0]))
    if pending.isEmpty():
        return accepted[0]
    pending = materialize(_with_conflict_group(pending))
    while (
        max_group_size := pending.groupBy("tangle")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    ) > replay_rows:
        accepted.append(
            materialize(
                _resolve_claims_sequentially(
                    _take_earliest_claims(pending, replay_rows, max_group_size)
                )
            )
        )
        pending = materialize(_filter_unblocked_claims(pending, accepted[-1]))
    return reduce(
        DataFrame.unionByName,
        accepted,
        materialize(_resolve_claims_sequentially(pending)),
    )
