"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from casesift.sources.storage import ensure_checkpoint_dir


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum ``name`` and a group total ``name_total`` for each entry in ``amounts``.

    Sums are grouped by ``group_by`` (non-null keys; empty for the whole table) and ordered by
    ``order_by``, which must be unique within a group. Summing a constant 1 yields a row number.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned into
    roughly equal sizes, so a large group spans many partitions. Running sums are computed per
    partition and then offset by the total of the preceding partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Range boundaries are sampled. Checkpoint so that both uses below, and any retried tasks,
    # see the same partition assignment for every row.
    partitioned_df = (
        df.withColumns(dict(amounts))
        .repartitionByRange(*group_by, *order_by)
        .withColumn("range_no", spark_partition_id())
        .checkpoint()
    )
    range_keys = [*group_by, "range_no"]

    group_window = Window.partitionBy(*group_by).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *range_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"{name}_before")
                for name in amounts
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in amounts],
        )
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: zeroifnull(f"{name}_before") + F.sum(name).over(running_window)
        for name in amounts
    }
    return (
        partitioned_df.join(offsets_df, range_keys)
        .withColumns(sums)
        .drop("range_no", *[f"{name}_before" for name in amounts])
    )
