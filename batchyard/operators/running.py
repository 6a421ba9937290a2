"""Window functions that stay parallel over very large groups or an entire table.

``Window.partitionBy(group)`` sends each group to a single task. This module instead
range-partitions rows into equal-sized slices, regardless of group, and evaluates the window within
each slice. Only groups on a slice boundary can span slices, so the carry-over table has at most
three rows per slice. The input rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchyard.operators.slicing import SliceBoundaries, composite_key

_AT_LOWER_CUT, _AT_UPPER_CUT, _ENCLOSED = range(3)


class Frame(Enum):
    """The rows of a group that a measure aggregates, relative to the current row."""

    SO_FAR = "the row and all before it"
    BEFORE = "all before the row"
    ONWARD = "the row and all after it"
    GROUP = "the whole group"


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over a window frame, with a function to combine two partial results."""

    value: Column | str
    frame: Frame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str, frame: Frame = Frame.SO_FAR) -> WindowMeasure:
    """Return a measure for the sum over the frame, which is 0 if the frame is empty."""
    return WindowMeasure(
        value, frame, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def row_count(frame: Frame = Frame.SO_FAR) -> WindowMeasure:
    """Return a measure for the frame's row count. By default this is the 1-based row number."""
    return total(F.lit(1), frame)


def greatest(value: Column | str, frame: Frame = Frame.SO_FAR) -> WindowMeasure:
    """Return a measure for the maximum non-null value in the frame."""
    return WindowMeasure(value, frame, F.max, F.greatest)


def least(value: Column | str, frame: Frame = Frame.SO_FAR) -> WindowMeasure:
    """Return a measure for the minimum non-null value in the frame."""
    return WindowMeasure(value, frame, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    rows: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, computed per ``by`` group in ascending ``order``.

    Nulls sort first and are valid group keys. ``order`` should be unique within a group; tied rows
    are ordered arbitrarily and cannot be split across slices. ``df`` is scanned several times, a
    few columns at a time, so materialize it first if it is expensive to compute. Passing ``rows``,
    the approximate row count, saves one scan. The result is range-partitioned by group and order.
    """
    group_key = composite_key(by)
    sort_key = F.struct(group_key.alias("group"), composite_key(order).alias("order"))
    boundaries = SliceBoundaries.sample(df, sort_key, rows=rows)
    boundary_groups = boundaries.cuts()["group"]
    sliced_df = boundaries.assign(df, "_slice")
    # Each slice has three segments: its lower-boundary group, upper-boundary group and interior.
    slice_id = F.col("_slice")
    segment_id = slice_id * 3 + (
        F.when(F.get(boundary_groups, slice_id - 1) == group_key, _AT_LOWER_CUT)
        .when(F.get(boundary_groups, slice_id) == group_key, _AT_UPPER_CUT)
        .otherwise(_ENCLOSED)
    )

    shuffled_df = sliced_df.repartitionById(boundaries.count, "_slice")
    if not by:
        # Spark's fast prefix sort uses only the leading key, which for this window is the
        # constant slice ID.
        shuffled_df = shuffled_df.sortWithinPartitions(order[0])
    slice_window = Window.partitionBy(*by, "_slice")
    local_agg_df = shuffled_df.withColumns(
        {
            f"_local_{name}": measure.aggregate(measure.value).over(
                _apply_window_frame(
                    slice_window,
                    order,
                    measure.frame,
                    measure.frame is not Frame.BEFORE,
                )
            )
            for name, measure in measures.items()
        }
    )
    carry_over_df = F.broadcast(
        _compute_carry_over(sliced_df, segment_id, boundary_groups, measures)
    )
    joined_df = local_agg_df.join(
        carry_over_df, segment_id == F.col("_stretch"), "left"
    )
    return joined_df.select(
        *df.columns, *(_combine_with_carry_over(*item) for item in measures.items())
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers, per ``by`` group or across the whole table."""
    return with_running_aggregates(df, order, by, rows, **{output_col: row_count()})


def _apply_window_frame(
    window: WindowSpec, order: Sequence[str], frame: Frame, inclusive: bool
) -> WindowSpec:
    # Reverse the sort for forward-looking frames: a growing frame is O(n), a shrinking one O(n^2).
    ordered_window = window.orderBy(
        *map(F.desc if frame is Frame.ONWARD else F.asc, order)
    )
    if frame is Frame.GROUP:
        return ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    return ordered_window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _compute_carry_over(
    sliced_df: DataFrame,
    segment_id: Column,
    boundary_groups: Column,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute each boundary segment's carry-over from the partial aggregates of its group."""
    segment_agg_df = sliced_df.groupBy(segment_id.alias("_stretch")).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    segment_type = F.col("_stretch") % 3
    boundary_index = (F.col("_stretch") / 3).cast("int") - (
        segment_type == _AT_LOWER_CUT
    ).cast("int")
    group_key = F.when(
        segment_type != _ENCLOSED, F.get(boundary_groups, boundary_index)
    )

    def build_carry_over_column(name: str, measure: WindowMeasure) -> Column:
        window = _apply_window_frame(
            Window.partitionBy(group_key), ["_stretch"], measure.frame, inclusive=False
        )
        carry_over = F.when(
            segment_type != _ENCLOSED, measure.aggregate(name).over(window)
        )
        return carry_over.alias(f"_carried_{name}")

    return segment_agg_df.select(
        "_stretch", *(build_carry_over_column(*item) for item in measures.items())
    )


def _combine_with_carry_over(name: str, measure: WindowMeasure) -> Column:
    local_agg = F.col(f"_local_{name}")
    carry_over = F.col(f"_carried_{name}")
    if measure.frame is Frame.GROUP:
        local_agg = F.when(carry_over.isNull(), local_agg)
    return measure.combine(local_agg, carry_over).alias(name)
