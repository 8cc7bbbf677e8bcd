"""Column-level DataFrame operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowercase_column_names(rows: DataFrame) -> DataFrame:
    """Lowercase all column names. Raise `ValueError` if any names differ only in case."""
    names = [name.lower() for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"columns differ only in case: {', '.join(duplicates)}")
    return rows.toDF(*names)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    After a plain `withColumn`, Spark inlines the expression into every downstream filter on it,
    so a payload would be parsed once per rule. Passing the values through a generator blocks
    this predicate pushdown.
    """
    temp_names = {name: f"_draft_{name}" for name in columns}
    computed = rows.withColumns(
        {temp_names[name]: column for name, column in columns.items()}
    )
    values = F.struct(
        *[F.col(temp_name).alias(name) for name, temp_name in temp_names.items()]
    )
    return computed.select("*", F.inline(F.array(values))).drop(*temp_names.values())


def with_literal_columns(rows: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add a constant column for each entry in `values`."""
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})
