"""Exact quantiles and top-k selection for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.operators.ordering import order_rows

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    *aggregates: Column
) -> DataFrame:
    """Compute exact quantiles of `value_col` per group, with one column for each named probability.

    For probability p and a group of n rows, the quantile is the value at ascending rank ceil(p * n).
    Additional `aggregates` are computed in the same pass and must weight each row by its `copies` column.
    """
    ranked = (
        order_rows(df, keys, [value_col])
        .with_running_total("_rank", F.col("copies"), total="_n")
        .rows
    )
    quantiles = [
        F.min(
            F.when(
                F.col("_rank") * p.denominator >= F.col("_n") * p.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, p in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(*quantiles, *aggregates)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `place`.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full to one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)
