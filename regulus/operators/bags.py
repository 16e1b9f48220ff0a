"""Bag (multiset) comparison of two DataFrames with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_difference(before: DataFrame, after: DataFrame, columns: list[str],
                   label: str = "change") -> DataFrame:
    """Rows whose count differs between two bags, one output row per surplus copy.

    ``label`` is ``'lost'`` for each copy in ``before`` beyond its count in
    ``after`` and ``'gained'`` for the reverse; NULL equals NULL.  A changed
    row shows as one lost and one gained row.  Both sides are counted in one
    aggregation (+1 per copy before, -1 per copy after, grouped by all
    columns, combined map-side), and only rows with a non-zero balance are
    expanded back into copies.
    """
    signed = (before.select(*columns, F.lit(1).alias("_side"))
              .unionByName(after.select(*columns, F.lit(-1).alias("_side"))))
    balance = (signed.groupBy(*columns).agg(F.sum("_side").alias("_net"))
               .where(F.col("_net") != 0))
    change = F.when(F.col("_net") > 0, F.lit("lost")).otherwise(F.lit("gained"))
    copies = F.explode(F.sequence(F.lit(1), F.abs(F.col("_net")).cast("int")))
    return (balance.select(change.alias(label), *columns, copies.alias("_copy"))
            .drop("_copy"))
