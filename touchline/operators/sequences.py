"""Skew-resistant window operations over long ordered histories.

A plain window sends all rows of a key to one task, and a single team can appear in a third of all
matches. These operators first aggregate within blocks of each history and then run a window over
the small per-block summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import SortOrder, collect_ranked, top_k_per_group
from touchline.sources.storage import materialize


def collect_trailing_items(
    frame: DataFrame,
    keys: Sequence[str],
    date_col: str,
    recency_order: SortOrder,
    item_expr: str,
    size: int,
) -> DataFrame:
    """Collect the last ``size`` items per key as of the end of each day into ``recent``, newest first.

    ``recency_order`` sorts a day's rows newest first, and ``item_expr`` is an SQL expression. Rows are
    pre-aggregated by day, so each window partition has at most one row per calendar day.
    """
    daily_items = (
        top_k_per_group(frame, [*keys, date_col], recency_order, size)
        .groupBy(*keys, date_col)
        .agg(collect_ranked(item_expr).alias("items"))
    )
    trailing_window = (
        Window.partitionBy(*keys).orderBy(F.desc(date_col)).rowsBetween(0, size - 1)
    )
    recent_items = F.slice(
        F.flatten(F.collect_list("items").over(trailing_window)), 1, size
    )
    return daily_items.select(*keys, date_col, recent_items.alias("recent"))


def find_consecutive_runs(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], label_col: str
) -> DataFrame:
    """Find each key's runs of consecutive rows with the same ``label_col`` value (gaps and islands).

    Returns the keys, the label, ``length``, and the ``order`` columns of the run's ``first`` and
    ``last`` rows. Only the first and last run of a block can span a block boundary, so only those
    are shuffled together and merged across blocks.
    """
    block_window = Window.partitionBy(*keys, "_block")
    ordered_window = block_window.orderBy(*order)
    sort_key = F.struct(*order)
    partial_runs = (
        _with_range_block(frame.select(*keys, *order, label_col), keys, order)
        .withColumn(
            "_starts",
            ~F.lag(label_col).over(ordered_window).eqNullSafe(F.col(label_col)),
        )
        .withColumn("_piece", F.count_if("_starts").over(ordered_window))
        .groupBy(*keys, "_block", "_piece", label_col)
        .agg(
            F.count("*").alias("length"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .withColumn("_pieces", F.max("_piece").over(block_window))
        .withColumn("_confined_to", F.expr("IF(_piece IN (1, _pieces), NULL, _block)"))
    )
    merge_window = Window.partitionBy(*keys, "_confined_to").orderBy("_block", "_piece")
    return (
        partial_runs.withColumn("_previous", F.lag(label_col).over(merge_window))
        .withColumn(
            "_run",
            F.expr(f"count_if(_piece > 1 OR NOT _previous <=> {label_col})").over(
                merge_window
            ),
        )
        .groupBy(*keys, "_confined_to", "_run", label_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("_confined_to", "_run")
    )


def sums_before(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """For each ``name: source`` in ``columns``, add the running sum of the key's preceding rows, or 0 if none.

    ``block`` optionally defines the blocks, such as days; it must be non-null and non-decreasing in
    ``order``. If omitted, blocks come from range partitioning, which samples the data.
    """

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _scan(frame, keys, order, columns, block, F.sum, null_safe_add)


def maxima_before(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add the running maximum of the preceding rows, or null if none. See :func:`sums_before`."""
    return _scan(frame, keys, order, columns, block, F.max, F.greatest)


def with_preceding_min(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, str],
    block: Column | None = None,
) -> DataFrame:
    """Add the running minimum of the preceding rows, or null if none. See :func:`sums_before`."""
    return _scan(frame, keys, order, columns, block, F.min, F.least)


def with_global_row_number(frame: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``rank_no``, a 1-based row number across the whole DataFrame."""
    with_counts = sums_before(
        frame.withColumn("_one", F.lit(1)), [], order, {"_earlier": "_one"}
    )
    return with_counts.selectExpr(*frame.columns, "_earlier + 1 AS rank_no")


def _with_range_block(
    frame: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition the rows into blocks of similar size, regardless of key skew, and add the id as ``_block``."""
    return frame.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )


def _scan(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Mapping[str, str],
    block: Column | None,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both branches below the same blocks.
    blocked = (
        materialize(_with_range_block(frame, keys, order))
        if block is None
        else frame.withColumn("_block", block)
    )
    block_keys = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        blocked.groupBy(*block_keys)
        .agg(*(aggregate(source).alias(name) for name, source in columns.items()))
        .select(
            *block_keys,
            *(
                aggregate(name).over(preceding_blocks).alias(f"_{name}")
                for name in columns
            ),
        )
    )
    return (
        blocked.withColumns(
            {
                name: aggregate(source).over(preceding_rows)
                for name, source in columns.items()
            }
        )
        .join(block_prefixes, block_keys, "left")
        .withColumns(
            {name: combine(F.col(name), F.col(f"_{name}")) for name in columns}
        )
        .select(*frame.columns, *columns)
    )
