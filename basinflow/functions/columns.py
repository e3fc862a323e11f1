"""Helpers for columns whose names come from settings or files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, translate


def quoted(name: str) -> str:
    """Backtick-quote a column name so that names like `P_TT_1.5m` are not parsed as nested fields."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def column_name(variable: Column | str) -> Column:
    """Normalize a source variable name to a column name: lowercase, with dots replaced by underscores."""
    return translate(
        variable, "ABCDEFGHIJKLMNOPQRSTUVWXYZ.", "abcdefghijklmnopqrstuvwxyz_"
    )


def plain_name(variable: str) -> str:
    """Apply the `column_name` normalization to a Python string."""
    return variable.lower().replace(".", "_")


def columns_containing(df: DataFrame, text: str) -> list[str]:
    return [name for name in df.columns if text in name]


def float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Aggregates skip nulls, whereas a single NaN propagates to the result."""
    float_cols = set(float_columns(df))
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def finite_or_null(name: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return expr(f"if(abs({quoted(name)}) < double('infinity'), {quoted(name)}, NULL)")
