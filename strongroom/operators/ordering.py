"""Skew-aware ordered window functions that split hot keys across tasks.

`Window.partitionBy(key)` sorts all rows of a key in one task. Here a hot key is range-partitioned into slices
on its sort order. Each slice gets its own window and is aggregated into one summary row. A window over those
summaries computes the carry-in from neighboring slices, which is broadcast back to the rows. There are only a few
summaries per task, regardless of data size. Other keys are not split, and without hot keys the plan is a
plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strongroom.operators.skew import key_hash, sample_for_skew

_SLICE, _PLACE = "_slice", "_place"


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed for per-slice evaluation.

    `within` evaluates the function over one slice's rows. `summary` aggregates a slice, given each row's sort key.
    `inherited` computes a slice's carry-in from the summaries of its key's slices. `combined` merges a row's
    slice-local result with that carry-in. If `backwards` is set, rows and slices are sorted in descending order.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column, WindowSpec], Column]
    backwards: bool = False


def previous_value(column: str) -> SlicedWindowFunction:
    """Return the value of `column` in the key's previous row (`lag`)."""
    return SlicedWindowFunction(
        lambda rows: F.lag(column).over(rows),
        lambda sort_key: F.max_by(column, sort_key),
        lambda summary, slices: F.lag(summary).over(slices),
        lambda local, carry_in, rows: F.when(
            F.lag(F.lit(True)).over(rows), local
        ).otherwise(carry_in),
    )


def following(column: str) -> SlicedWindowFunction:
    """Return the value of `column` in the key's next row (`lead`)."""
    return SlicedWindowFunction(
        lambda rows: F.lead(column).over(rows),
        lambda sort_key: F.min_by(column, sort_key),
        lambda summary, slices: F.lead(summary).over(slices),
        lambda local, carry_in, rows: F.when(
            F.lead(F.lit(True)).over(rows), local
        ).otherwise(carry_in),
    )


def running_sum(column: Column | str) -> SlicedWindowFunction:
    """Return the cumulative sum of `column` per key, including the current row. Values must not be null."""
    return _running_aggregate(
        F.sum, column, lambda local, carry_in: local + F.coalesce(carry_in, F.lit(0))
    )


def running_max(column: Column | str) -> SlicedWindowFunction:
    """Return the cumulative maximum of `column` per key, including the current row and ignoring nulls."""
    return _running_aggregate(F.max, column, F.greatest)


def reverse_running_min(column: Column | str) -> SlicedWindowFunction:
    """Return the minimum of `column` from the current row through the key's last row, ignoring nulls."""
    return _running_aggregate(F.min, column, F.least)._replace(backwards=True)


def total(column: Column | str) -> SlicedWindowFunction:
    """Return the sum of `column` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        lambda rows: F.sum(column).over(rows.rowsBetween(*unbounded_frame)),
        lambda sort_key: F.sum(column),
        lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(*unbounded_frame)
        ),
        lambda local, carry_in, rows: F.coalesce(carry_in, local),
    )


def _running_aggregate(
    agg_func: Callable[[Column | str], Column],
    column: Column | str,
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        lambda rows: agg_func(column).over(
            rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        lambda sort_key: agg_func(column),
        lambda summary, slices: agg_func(summary).over(
            slices.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda local, carry_in, rows: combine(local, carry_in),
    )


class _SliceBoundaries(NamedTuple):
    """Slice boundaries for hot keys. `places` is a sorted array of `count` (key hash, sort key) pairs."""

    places: Column
    count: int
    is_hot: Column


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by `key` and sorted ascending by `order`. An empty key orders the whole table."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None = None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Self:
        """Create a window, sampling `rows` to choose slice boundaries for hot keys.

        Boundaries use all `order` columns, so a burst of rows with the same timestamp is also split.
        """
        skew_sample = sample_for_skew(rows.select(_place(key, order).alias("place")))
        return cls(
            tuple(key),
            tuple(order),
            _choose_slice_boundaries(key, *skew_sample) if skew_sample else None,
        )

    def scan(self, rows: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add a column for each window function. Successive calls on the same rows share one shuffle."""
        partition_cols = list(self.key) or [key_hash(self.key)]
        if self.cuts is None:
            return rows.withColumns(
                {
                    name: func.within(
                        _build_window_spec(partition_cols, self.order, func)
                    )
                    for name, func in window_funcs.items()
                }
            )

        rows = rows if _SLICE in rows.columns else self._sliced(rows)
        slice_key = F.struct(*self.key, _SLICE)
        summary_cols = []
        carry_in_cols = []
        result_cols = {}
        for name, func in window_funcs.items():
            local_window = _build_window_spec([*self.key, _SLICE], self.order, func)
            summary_cols.append(func.summary(F.struct(*self.order)).alias(f"_{name}"))
            carry_in_cols.append(
                func.inherited(
                    F.col(f"_{name}"),
                    _build_window_spec(partition_cols, [_SLICE], func),
                ).alias(f"_{name}")
            )
            result_cols[name] = func.combined(
                func.within(local_window), F.col(f"_{name}"), local_window
            )
        summary_df = (
            rows.filter(self.cuts.is_hot).groupBy(*self.key, _SLICE).agg(*summary_cols)
        )
        carry_in_df = summary_df.select(slice_key.alias("_heir"), *carry_in_cols)
        # Safe to broadcast: one row per hot key slice, at most twice the number of boundaries already collected.
        joined_df = rows.join(
            F.broadcast(carry_in_df), slice_key == F.col("_heir"), "left"
        )
        return joined_df.withColumns(result_cols).drop(*carry_in_df.columns)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign each hot key row a slice ID (the number of boundaries before it) by binary search, avoiding a join."""
        rows = rows.withColumns(
            {_SLICE: F.when(self.cuts.is_hot, 0), _PLACE: _place(self.key, self.order)}
        )
        for power in reversed(range(self.cuts.count.bit_length())):
            candidate_slice = F.col(_SLICE) + 2**power
            is_past_boundary = F.get(self.cuts.places, candidate_slice - 1) < F.col(
                _PLACE
            )
            rows = rows.withColumn(
                _SLICE,
                F.when(is_past_boundary, candidate_slice).otherwise(F.col(_SLICE)),
            )
        return rows.drop(_PLACE)


def _place(key: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(key_hash(key).alias("code"), F.struct(*order).alias("position"))


def _choose_slice_boundaries(
    key: Sequence[str], sample_df: DataFrame, samples_per_slice: int
) -> _SliceBoundaries | None:
    """Place a boundary after every `samples_per_slice` sampled rows of each key, giving about one per slice."""
    rank = F.row_number().over(Window.partitionBy("place.code").orderBy("place"))
    boundary_df = (
        sample_df.withColumn("rank", rank)
        .filter(F.col("rank") % samples_per_slice == 0)
        .select("place")
    )
    # Collect the boundaries to the driver so that every evaluation of the plan slices rows identically.
    boundary_table = boundary_df.toArrow()
    if not boundary_table.num_rows:
        return None
    boundary_array_df = sample_df.sparkSession.createDataFrame(
        boundary_table, boundary_df.schema
    ).agg(F.sort_array(F.collect_list("place")))
    return _SliceBoundaries(
        boundary_array_df.scalar(),
        boundary_table.num_rows,
        key_hash(key).isin(*set(boundary_table.flatten()["place.code"].to_pylist())),
    )


def _build_window_spec(
    partition_cols: Sequence[Column | str],
    order: Sequence[str],
    func: SlicedWindowFunction,
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if func.backwards else F.asc, order)
    )
