"""Helpers for missing values, boolean strings and numeric arrays.

Expressions over dozens of columns are written as one SQL string, which Spark builds in a single call.
"""

import math
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_double_literal(value: float) -> str:
    """Format a number as an exact SQL double literal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def nullify_non_finite(df: DataFrame, required: Collection[str] = ()) -> DataFrame:
    """Replace NaN and infinity with null in every double column, so comparisons fail and aggregates ignore them.

    Rows that would get a null in a `required` column are dropped instead, which executes far less code per row.
    """
    if required:
        # Any finite number times zero is zero. Infinity and NaN give NaN, and null gives null.
        df = df.filter(
            " + ".join(f"{quote_identifier(name)} * 0D" for name in required) + " = 0D"
        )
    # Spark orders NaN above infinity, so one comparison excludes both.
    template = "if(abs({0}) < double('Infinity'), {0}, NULL) AS {0}"
    return df.selectExpr(
        *(
            (
                template.format(quote_identifier(name))
                if dtype == "double" and name not in required
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true where none of the columns is null."""
    return F.expr(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into an array of doubles, preserving nulls."""
    return F.expr(
        f"CAST(array({', '.join(map(quote_identifier, columns))}) AS array<double>)"
    )


def literal_at_index(values: Iterable, index_col: str) -> Column:
    """Look up a value in a small literal array by the zero-based index in `index_col`."""
    return F.lit(list(values))[F.col(index_col)]


def parse_boolean(text: Column) -> Column:
    """Parse 'True' and 'False' as booleans. Any other value becomes null."""
    return F.when(text == "True", True).when(text == "False", False)
