"""Split and dividend adjustment of Yahoo bars from each bar's own adjusted close.

factor = adj_close / close when both are known and close is not zero; open,
high and low are scaled by it, close becomes adj_close and volume is kept.
Division uses ``try_divide`` so a zero close gives null instead of failing
the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def adjustment_factor(close: Column, adj_close: Column) -> Column:
    return F.when(close.isNotNull() & adj_close.isNotNull() & (close != 0), F.try_divide(adj_close, close))


def adjusted_columns(df: DataFrame) -> dict[str, Column]:
    factor = adjustment_factor(F.col("close"), F.col("adj_close"))
    return {
        "open": F.col("open") * factor,
        "high": F.col("high") * factor,
        "low": F.col("low") * factor,
        "close": F.col("adj_close"),
    }


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Replace open, high, low and close by adjusted values; drops adj_close."""
    return bars.withColumns(adjusted_columns(bars)).drop("adj_close")
