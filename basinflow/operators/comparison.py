"""Diff the daily tables of two conversions.

The tables are joined once on basin and date, so a large basin is distributed across tasks by date. Only differences
are kept after the join. Counts of unchanged values are derived from them and from the old table's date counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from basinflow.functions.columns import quoted, text_literal
from basinflow.operators.joins import join_daily_tables, union_all
from basinflow.settings import BASIN, BASIN_DAY

CHANGE_THRESHOLD = 1e-9


def diff_values(
    old: DataFrame,
    new: DataFrame,
    variables: Sequence[str],
    threshold: float = CHANGE_THRESHOLD,
) -> DataFrame:
    """Return one row per basin, date and `variable` that differs, with `change`, `old_value` and `new_value`.

    Both tables must have one row per basin and date. For a date in only one table, every variable is `added` or
    `removed`, even if null. On shared dates a variable is `changed` if it is null on one side only, or if its values
    differ by more than `threshold`. NaN values and columns missing from one table are treated as null.
    """
    if not variables or (
        unknown := [
            name for name in variables if name not in {*old.columns, *new.columns}
        ]
    ):
        raise ValueError(
            f"Neither table has the variables {unknown}"
            if variables
            else "There is nothing to compare"
        )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        values = (
            f"nanvl(double({quoted(name) if name in df.columns else 'NULL'}), NULL)"
            for name in variables
        )
        return df.selectExpr(*BASIN_DAY, f"array({', '.join(values)}) AS {alias}")

    differs = f"coalesce(nanvl(abs(new_value - old_value), 0) > {float(threshold)!r}D, NOT old_value <=> new_value)"
    return (
        join_daily_tables(pack_values(old, "old"), pack_values(new, "new"), "full")
        .where("NOT old <=> new")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(text_literal, variables))})) AS (place, variable)",
        )
        .selectExpr(
            *BASIN_DAY,
            "variable",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            "old[place] AS old_value",
            "new[place] AS new_value",
        )
        .where(f"change <> 'changed' OR {differs}")
    )


def summarize_changes(
    changes: DataFrame, old: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Count added, removed, changed and unchanged dates per variable for every basin in either table.

    `max_change` is the largest absolute difference among changed dates where both values are non-null.
    """
    old_date_counts = (
        old.groupBy(*BASIN)
        .count()
        .withColumn("variable", explode(lit(list(variables))))
    )
    counts = (
        expr(f"count_if(change = '{change}') AS n_{change}")
        for change in ("added", "removed", "changed")
    )
    return (
        union_all([changes, old_date_counts])
        .groupBy(*BASIN, "variable")
        .agg(
            *counts,
            expr("coalesce(sum(count), 0) - count_if(change <> 'added') AS n_same"),
            expr("max(abs(new_value - old_value)) AS max_change"),
        )
    )
