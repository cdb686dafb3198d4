"""Helpers for aliasing columns and embedding parameters in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `groupBy`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Explode each row into one row per parameter record, with the fields in `schema` (DDL) as columns."""
    return F.inline(
        F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of parameter records."""
    return spark.range(1, numPartitions=1).select(explode_records(records, schema))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)
