"""Window operators over a long funnel: previous count, percent rates, rounded rates.

Windows partition by the segment columns and order by step, so each segment
is one small sorted group; a global funnel is a single group of a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.functions.columns import conversion_rate, drop_off_rate, safe_percent


def _window(by: Sequence[str], step_col: str):
    return Window.partitionBy(*by).orderBy(step_col) if by else Window.orderBy(step_col)


def previous_count(n: str, by: Sequence[str] = (), step_col: str = "funnel_step") -> Column:
    """Count of the preceding stage of the same segment; null for the first."""
    return F.lag(n, 1).over(_window(by, step_col))


def first_count(n: str, by: Sequence[str] = (), step_col: str = "funnel_step") -> Column:
    w = _window(by, step_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.first(n).over(w)


def percent_of_previous(n: str, by: Sequence[str] = (), step_col: str = "funnel_step") -> Column:
    """``n / previous step's n * 100``, unrounded; null at the first step or for a zero divisor."""
    return safe_percent(F.col(n), previous_count(n, by, step_col))


def percent_of_top(n: str, by: Sequence[str] = (), step_col: str = "funnel_step") -> Column:
    """``n / first step's n * 100``, unrounded; null when the first step is zero."""
    return safe_percent(F.col(n), first_count(n, by, step_col))


def with_percent_rates(df: DataFrame, n: str, by: Sequence[str] = (), step_col: str = "funnel_step") -> DataFrame:
    """Adds ``percent_of_previous`` and ``percent_of_top``, unrounded, null for a zero divisor."""
    return df.withColumns(
        {
            "percent_of_previous": percent_of_previous(n, by, step_col),
            "percent_of_top": percent_of_top(n, by, step_col),
        }
    )


def with_rounded_rates(
    df: DataFrame,
    n: str,
    by: Sequence[str] = (),
    step_col: str = "funnel_step",
    percent: bool = False,
    drop_col: str = "drop_off_rate",
    conv_col: str = "conversion_rate",
) -> DataFrame:
    """Adds ``drop_off`` (the previous count) and the two rates rounded separately."""
    prev = previous_count(n, by, step_col)
    out = df.withColumn("drop_off", prev)
    return out.withColumns(
        {
            drop_col: drop_off_rate(F.col(n), F.col("drop_off"), percent),
            conv_col: conversion_rate(F.col(n), F.col("drop_off"), percent),
        }
    )
