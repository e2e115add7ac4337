"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from wardline.functions.numbers import fill_zero
from wardline.sources.tables import materialize

# Each block holds at most 2**BLOCK_BITS rows.
BLOCK_BITS = 15


def running_totals(
    df: DataFrame, group_keys: Sequence[str], order: Column, measures: Sequence[str]
) -> DataFrame:
    """Add an inclusive cumulative sum `running_<measure>` and a group total `total_<measure>`.

    `order` must be unique within a group, and group keys must not be null.

    A plain window would process an entire group in one task. Instead, rows are range-partitioned,
    sorted and split into small blocks. Each block is summed independently, then offset by the
    totals of the preceding blocks. Range boundaries depend on sampling, so the blocks are
    materialized before they are used twice.
    """
    sorted_df = df.repartitionByRange(*group_keys, order).sortWithinPartitions(
        *group_keys, order
    )
    block_id = shiftright(monotonically_increasing_id(), BLOCK_BITS)
    blocks = materialize(sorted_df.withColumn("_block", block_id))
    keys = [*group_keys, "_block"]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocks.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = blocks.withColumns(
        {f"_within_{name}": F.sum(name).over(window) for name in measures}
    )

    def add_offset(name: str) -> Column:
        return (fill_zero(f"_before_{name}") + col(f"_within_{name}")).alias(
            f"running_{name}"
        )

    total_columns = (f"total_{name}" for name in measures)
    return sums.join(offsets, keys).select(
        *df.columns, *map(add_offset, measures), *total_columns
    )
