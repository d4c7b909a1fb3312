"""Relational integrity constraints, implemented as checks over whole tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldframe.functions.text import normalize_code
from coldframe.operators.joins import fits_broadcast, lookup_join
from coldframe.sources.catalog import FOREIGN_KEYS, Field, ForeignKey, TableSpec
from coldframe.sources.scratch import materialize


def _find_source_column(df: DataFrame, field: Field) -> str | None:
    """Return the column matching the field's name or alias, ignoring case, or None."""
    columns_by_name = {name.lower(): name for name in df.columns}
    return columns_by_name.get(field.name) or columns_by_name.get(field.alias)


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then the table's columns cast to their types. Missing columns get defaults; nulls stay null."""

    def conform_column(field: Field) -> Column:
        source_column = _find_source_column(df, field)
        return (
            (F.col(source_column) if source_column else F.lit(field.default))
            .cast(field.type)
            .alias(field.name)
        )

    return df.select(*keep, *map(conform_column, spec.fields))


def violations(df: DataFrame, fields: Iterable[Field]) -> Column:
    """Return each row's constraint violations as ``array<struct<column_name, rule>>``, skipping missing columns."""
    violation_exprs = []
    for field in fields:
        name = _find_source_column(df, field)
        if name is None:
            continue
        value = F.col(name)
        failure_conditions = {}
        if field.required:
            failure_conditions["not_null"] = F.isnull(value)
        if field.length is not None:
            failure_conditions["too_long"] = F.length(value) > field.length
        if field.type.startswith("decimal"):
            failure_conditions["out_of_range"] = F.isnotnull(value) & F.isnull(
                value.try_cast(field.type)
            )
        for rule, condition in failure_conditions.items():
            violation_exprs.append(
                F.when(
                    condition,
                    F.expr(f"struct('{name}' AS column_name, '{rule}' AS rule)"),
                )
            )
    return F.array_compact(F.array(*violation_exprs))


def check_columns(
    df: DataFrame, table_name: str, fields: Iterable[Field], row_id: str
) -> DataFrame:
    """Return (table_name, ``row_id``, column_name, rule) for each not-null, length or numeric range violation."""
    return df.select(
        F.lit(table_name).alias("table_name"), row_id, F.inline(violations(df, fields))
    )


def check_unique(
    spec: TableSpec, stored: DataFrame, staged: DataFrame | None = None
) -> DataFrame:
    """Return the unique-key values that are duplicated in the union of stored and staged rows."""
    unique_fields = [field for field in spec.fields if field.unique]

    def unpivot_keys(df: DataFrame, is_staged: bool) -> DataFrame:
        stack_args = []
        for field in unique_fields:
            value = F.col(_find_source_column(df, field))
            value = (
                normalize_code(value)
                if field.type == "string"
                else value.cast("string")
            )
            stack_args += [F.lit(f"{spec.name}.{field.name}"), value]
        pairs = F.stack(F.lit(len(unique_fields)), *stack_args).alias(
            "key_name", "key_value"
        )
        return df.select(pairs, F.lit(is_staged).alias("staged"))

    key_values = unpivot_keys(stored, False)
    if staged is not None:
        key_values = key_values.unionByName(unpivot_keys(staged, True))
    counts = key_values.dropna().groupBy("key_name", "key_value")
    counts = counts.agg(
        F.expr("count_if(NOT staged) AS n_stored"),
        F.expr("count_if(staged) AS n_staged"),
    )
    return counts.filter("n_stored + n_staged > 1")


def _get_applicable_foreign_keys(tables: Mapping[str, DataFrame]) -> list[ForeignKey]:
    keys = [key for key in FOREIGN_KEYS if key.child in tables and key.parent in tables]
    if not keys:
        raise ValueError(f"no foreign key connects the tables {sorted(tables)}")
    return keys


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (foreign_key, child_id, missing_id) for each orphaned row. Keys involving missing tables are skipped."""

    def find_orphans(key: ForeignKey) -> DataFrame:
        children = (
            tables[key.child]
            .selectExpr("id AS child_id", f"{key.column} AS missing_id")
            .dropna()
        )
        parents = tables[key.parent].selectExpr("id AS missing_id")
        if fits_broadcast(parents):
            unmatched = lookup_join(children, parents, "missing_id", "left_anti")
        else:
            # Compare only distinct keys against the parent table. Missing keys are usually few enough to broadcast.
            missing_keys = materialize(
                children.select("missing_id").distinct().exceptAll(parents)
            )
            unmatched = lookup_join(
                children, missing_keys, "missing_id", spread=["child_id"]
            )
        return unmatched.select(
            F.lit(key.name).alias("foreign_key"), "child_id", "missing_id"
        )

    return reduce(
        DataFrame.unionByName, map(find_orphans, _get_applicable_foreign_keys(tables))
    )


def check_restrict(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the references to each parent row and flag whether RESTRICT blocks deleting it or updating its key."""
    keys = _get_applicable_foreign_keys(tables)
    parents = [
        tables[name].selectExpr(f"'{name}' AS table_name", "id", "TRUE AS is_parent")
        for name in dict.fromkeys(key.parent for key in keys)
    ]
    references = [
        tables[key.child].selectExpr(
            f"'{key.parent}' AS table_name", f"{key.column} AS id", "FALSE AS is_parent"
        )
        for key in keys
    ]
    counts = reduce(DataFrame.unionByName, parents + references).groupBy(
        "table_name", "id"
    )
    counts = counts.agg(
        F.expr("count_if(NOT is_parent) AS n_children"),
        F.expr("bool_or(is_parent) AS stored"),
    )
    return counts.filter("stored").selectExpr(
        "table_name", "id", "n_children", "n_children > 0 AS blocked"
    )
