"""Small building blocks shared by the feed operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_position(df: DataFrame, key: list[str], value_cols: list[str], order_col: str) -> DataFrame:
    """One row per key carrying the values of the row with the smallest ``order_col``."""
    packed = F.min(F.struct(F.col(order_col).alias("_o"), *[F.col(c) for c in value_cols]))
    return (df.filter(F.col(order_col).isNotNull()).groupBy(*key).agg(packed.alias("_m"))
            .select(*key, *[F.col("_m")[c].alias(c) for c in value_cols], F.col("_m")["_o"].alias(order_col)))


def payload_digest(payload: Column) -> Column:
    """256-bit digest standing in for the payload when de-duplicating landed rows."""
    return F.sha2(payload, 256)


def strict_lookup(value: Column, message: str) -> Column:
    """Fail the query when a lookup missed, for callers asking for strict mode."""
    return F.when(value.isNull(), F.raise_error(F.lit(message))).otherwise(value)
