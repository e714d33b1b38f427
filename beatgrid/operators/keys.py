"""Assign consecutive row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from beatgrid.sources.scratch import checkpoint_and_measure

# `monotonically_increasing_id` stores the row position in the lower 33 bits and the partition ID in the upper bits.
_PARTITION_STEP = 2**33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 and ordered by `order_by`.

    Rows are range-partitioned, and each partition is offset by the row count of the preceding ones. They are
    checkpointed before counting, so executor loss cannot change the numbering.
    """
    sorted_df, metrics = checkpoint_and_measure(
        df.orderBy(*order_by).selectExpr(
            "*", "monotonically_increasing_id() AS _place"
        ),
        last="max(_place)",
    )
    row_number_expr = f"_place % {_PARTITION_STEP} + 1"
    if (metrics["last"] or 0) >= _PARTITION_STEP:
        partition_expr = f"int(_place DIV {_PARTITION_STEP})"
        partition_sizes = dict(
            sorted_df.selectExpr(f"{partition_expr} AS part")
            .groupBy("part")
            .count()
            .collect()
        )
        offsets = [0]
        for partition_id in range(max(partition_sizes)):
            offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
        row_number_expr += f" + array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    return sorted_df.selectExpr(
        f"{row_number_expr} AS {output_col}", "* EXCEPT (_place)"
    )
