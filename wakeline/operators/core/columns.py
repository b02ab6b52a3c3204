"""Helpers to avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions, such as parsers, only once even if filtered on later.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference. It does
    not push filters through a generator, so a single-row generator prevents repeated evaluation.
    """
    generator = explode(
        array(struct(*(expr.alias(name) for name, expr in columns.items())))
    )
    return (
        df.select("*", generator.alias("_once"))
        .withColumns({name: col("_once")[name] for name in columns})
        .drop("_once")
    )
