"""Validate the database's integrity constraints on tables that do not enforce them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.entities import unique_value
from skyledger.model import FLIGHT, TEXT_WIDTHS, Entity
from skyledger.operators.frames import union_all


def count_violations(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count violating rows per ``entity``, ``column_name`` and ``rule``, including rules with no violations.

    Rows are pre-aggregated by value before any join, so hot keys do not cause skew.
    """
    reports = []
    for entity, df in tables.items():
        checks = [
            _count_row_violations(df, entity),
            _summarise_violations(
                _find_duplicate_values(df, *entity.key),
                ",".join(entity.key),
                "duplicate_key",
            ),
        ]
        if entity.unique:
            checks.append(
                _summarise_violations(
                    _find_duplicate_values(df, unique_value(entity.unique)),
                    entity.unique,
                    "taken",
                )
            )
        for column, parent in entity.parents.items():
            parent_keys = tables[parent].select(*parent.key).toDF(column)
            reference_counts = df.dropna(subset=[column]).groupBy(column).count()
            checks.append(
                _summarise_violations(
                    reference_counts.join(parent_keys, column, "left_anti"),
                    column,
                    "missing_parent",
                )
            )
        reports += [
            check.select(F.lit(entity.name).alias("entity"), "*") for check in checks
        ]
    return union_all(reports)


def _count_row_violations(df: DataFrame, entity: Entity) -> DataFrame:
    """Count violations of all row-level constraints in a single pass."""
    rules = {(column, "null_value"): f"{column} IS NULL" for column in entity.columns}
    rules |= {
        (c, "too_long"): f"length({c}) > {TEXT_WIDTHS[c]}"
        for c in entity.columns
        if c in TEXT_WIDTHS
    }
    if entity is FLIGHT:
        rules["arrival_iata_code", "same_airports"] = (
            "departure_iata_code = arrival_iata_code"
        )
    stack_args = ", ".join(
        f"'{column}', '{rule}', count_if({condition})"
        for (column, rule), condition in rules.items()
    )
    return df.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule, violations)"
    )


def _find_duplicate_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.groupBy(*columns).count().where("count > 1")


def _summarise_violations(
    violation_counts: DataFrame, column: str, rule: str
) -> DataFrame:
    labels = [f"'{column}' AS column_name", f"'{rule}' AS rule"]
    return violation_counts.selectExpr(*labels, "coalesce(sum(count), 0) AS violations")
