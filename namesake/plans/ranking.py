"""Ranking and ordering within groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from namesake.plans.layout import task_count
from namesake.plans.staging import materialize


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending order, using map-side partial aggregation."""
    value_columns = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `place`.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a hot key shuffles at most
    `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows overall, numbered from 1 in `place` after applying the limit."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("place", row_number)


def with_previous_non_null(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the last non-null `value_column` from preceding rows with the same non-null key.

    Rows are range-partitioned, so a hot key spans many partitions. One window runs within each
    range, and a second, over one summary row per range, carries values across range boundaries.
    Computing the boundaries takes an extra pass over `df`, so stage it if it is expensive.
    """
    partitioned = materialize(
        df.repartitionByRange(task_count(df.sparkSession), key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    def get_previous_value(
        partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        return last(value_column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    non_null_position = when(col(value_column).isNotNull(), struct(*order_by))
    boundary_values = (
        partitioned.groupBy(key, "_range")
        .agg(max_by(value_column, non_null_position).alias(value_column))
        .select(key, "_range", get_previous_value([key], ["_range"]).alias("_carried"))
    )
    return (
        partitioned.join(boundary_values, [key, "_range"])
        .withColumn(
            output_column,
            coalesce(get_previous_value([key, "_range"], order_by), "_carried"),
        )
        .drop("_range", "_carried")
    )
