"""Exact, linearly interpolated percentiles for groups of any size.

Sorting a group in one task works for a circle, but not for a skewed district with a third of the
rows or for the whole panel, and Spark's ``percentile`` has the same limit. Groups above a row limit
therefore use iterative histogram refinement: count the values per grid cell, keep the cell that
contains the target rank, and subdivide it until one distinct value is left. Only cell aggregates are
shuffled. This usually takes two scans and never more than four, since a double has finite precision.

Values must be finite or null; nulls are ignored. Both methods give bit-identical results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.functions.months import month_array
from rationcast.operators.joins import skew_join
from rationcast.operators.shapes import unpivot_by_position, string_array_literal
from rationcast.sources.workspace import stage

GROUP_ROW_LIMIT = 100_000

Shares = float | Sequence[float]

# Cells per doubling of the value at each refinement level. Every cell is nested in a cell of the
# previous grid, and a cell of the finest grid holds fewer than _MOST_CELLS distinct doubles.
_GRID_STEPS = (2**6, 2**22, 2**38)
_MOST_CELLS = 2**20


def _interpolation_sql(position: str, lower: str, upper: str) -> str:
    """Build SQL that interpolates between ``lower`` and ``upper`` at a fractional position."""
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def small_group_percentiles(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], quantiles: Shares
) -> DataFrame:
    """Like ``exact_percentiles``, for groups that are known to fit in a single task.

    With many small groups, one ``collect_list`` per group is several times faster than a
    ``percentile`` buffer for each measure.
    """

    def build_quantile_sql(quantile: float) -> str:
        position = f"{quantile!r}D * (size(xs) - 1)"
        lower, upper = (
            f"get(xs, int({round_fn}({position})))" for round_fn in ("floor", "ceil")
        )
        return _interpolation_sql(position, lower, upper)

    if isinstance(quantiles, float):
        result_sql = build_quantile_sql(quantiles)
    else:
        result_sql = f"IF(size(xs) > 0, array({', '.join(map(build_quantile_sql, quantiles))}), NULL)"
    columns_sql = ", ".join(f"rows.{name}" for name in measures)
    sorted_sql = f"transform(array({columns_sql}), xs -> sort_array(array_compact(xs)))"
    groups = rows.groupBy(*keys).agg(F.collect_list(F.struct(*measures)).alias("rows"))
    percentiles = groups.selectExpr(
        *keys,
        "bigint(size(rows)) AS basis_rows",
        f"transform({sorted_sql}, xs -> {result_sql}) AS results",
    )
    return _expand_results(percentiles, measures)


def _expand_results(percentiles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Expand ``results``, which is indexed by measure position, into one column per measure."""
    columns = (
        f"results[{position}] AS {name}" for position, name in enumerate(measures)
    )
    return percentiles.selectExpr("* EXCEPT (results)", *columns)


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quantiles: Shares,
    *,
    group_row_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Compute ``basis_rows`` and each measure's percentile per group. Keys must be non-null.

    If ``quantiles`` is a sequence, it must be ascending and each measure becomes an array. The input
    is scanned several times, so it should be stored or staged.
    """
    keys = list(keys)
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("basis_rows"))
    large_groups = group_sizes.filter(F.col("basis_rows") > group_row_limit)
    if large_groups.isEmpty():
        return small_group_percentiles(rows, keys, measures, quantiles)
    group_spec = _GroupSpec(keys, parts=keys)
    if not keys:
        large_results = _search_percentiles(rows, group_spec, measures, quantiles)
        return large_results.select(group_sizes.scalar().alias("basis_rows"), *measures)
    large_groups = stage(large_groups)
    large_group_rows, small_group_rows = (
        skew_join(rows, large_groups, keys, how) for how in ("left_semi", "left_anti")
    )
    large_results = _search_percentiles(
        large_group_rows, group_spec, measures, quantiles
    )
    small_results = small_group_percentiles(small_group_rows, keys, measures, quantiles)
    return small_results.unionByName(
        large_results.drop("value_count").join(large_groups, keys, "right")
    )


def percentiles_before(
    rows: DataFrame,
    months: Sequence[date],
    measures: Sequence[str],
    quantiles: Shares,
    *,
    group_row_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Compute, for each month (``date``), the percentiles of all rows dated before it.

    These expanding windows overlap almost entirely, so each value is counted once, under the first
    month it precedes, and only the counts are replicated to later months. Measures must be non-null.
    """
    first_after = F.coalesce(
        *(F.when(F.col("date") < month, month) for month in sorted(months))
    )

    def replicate_to_later_months(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("date", F.explode(month_array(months)))
        return exploded.filter(F.col("date") >= F.col("first_after"))

    history = rows.filter(F.col("date") < max(months)).withColumn(
        "first_after", first_after
    )
    if rows.count() * len(months) <= group_row_limit:
        return small_group_percentiles(
            replicate_to_later_months(history), ["date"], measures, quantiles
        )
    group_spec = _GroupSpec(
        ["date"], parts=["first_after"], assign=replicate_to_later_months
    )
    return _search_percentiles(
        history, group_spec, measures, quantiles
    ).withColumnRenamed("value_count", "basis_rows")


@dataclass(frozen=True)
class _GroupSpec:
    """Rows are pre-aggregated by ``parts``. If groups overlap, ``assign`` adds each part's ``keys``."""

    keys: list[str]
    parts: list[str]
    assign: Callable[[DataFrame], DataFrame] | None = None

    def count_cells(self, values: DataFrame, cell: Column) -> DataFrame:
        """Compute the minimum, maximum and count of values per group, measure and cell."""
        cell_keys = ["measure", "parent", "cell"]
        cells = (
            values.withColumn("cell", cell)
            .groupBy(*self.parts, *cell_keys)
            .agg(
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.count("*").alias("n"),
            )
        )
        if self.assign is None:
            return cells
        merge_aggs = (
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("n").alias("n"),
        )
        return self.assign(cells).groupBy(*self.keys, *cell_keys).agg(*merge_aggs)


def _search_percentiles(
    rows: DataFrame, group_spec: _GroupSpec, measures: Sequence[str], quantiles: Shares
) -> DataFrame:
    """Compute percentiles for groups of any size. ``value_count`` is the largest count of any measure."""
    is_scalar = isinstance(quantiles, float)
    keys = group_spec.keys
    bounds = _find_bounding_values(
        rows, group_spec, measures, [quantiles] if is_scalar else list(quantiles)
    )
    interpolated = bounds.groupBy(*keys, "measure", "count", "share").agg(
        F.expr(_interpolation_sql("share * (count - 1)", "min(low)", "max(low)")).alias(
            "value"
        )
    )
    result = F.max("value") if is_scalar else F.sort_array(F.collect_list("value"))
    per_measure = interpolated.groupBy(*keys, "measure", "count").agg(
        result.alias("result")
    )
    per_group = per_measure.groupBy(*keys).agg(
        F.max("count").alias("value_count"),
        F.map_from_entries(F.collect_list(F.struct("measure", "result"))).alias(
            "results"
        ),
    )
    return _expand_results(per_group, measures)


def _grid(steps: int) -> Column:
    """Return a value's cell on a log-scale grid, which needs no bounds and is robust to outliers."""
    value = F.col("value")
    # The offset keeps the logarithm positive even for the smallest double.
    scaled = F.signum(value) * (F.log2(F.abs(value)) + 1100) * steps
    return F.when(value == 0, 0).otherwise(F.floor(scaled))


def _find_bounding_values(
    rows: DataFrame,
    group_spec: _GroupSpec,
    measures: Sequence[str],
    quantiles: list[float],
) -> DataFrame:
    """Find the values (``low``) at each quantile's floor and ceiling rank, per group and measure."""
    series_keys = [*group_spec.keys, "measure"]
    search_keys = [*series_keys, "count", "share", "rank"]
    position = F.col("share") * (F.col("count") - 1)
    grids = iter(map(_grid, _GRID_STEPS))
    grid = next(grids)
    unbounded_spans = dict.fromkeys(range(len(measures)), (-math.inf, math.inf))
    values = _unpivot_values_in_spans(rows, group_spec, measures, unbounded_spans)
    cells = (
        group_spec.count_cells(values.withColumn("parent", F.lit(0)), grid)
        .withColumns(
            {
                "count": F.sum("n").over(Window.partitionBy(series_keys)),
                "below": F.lit(0),
            }
        )
        .withColumn("share", F.explode(F.lit(quantiles)))
        .withColumn("rank", F.explode(F.sequence(F.floor(position), F.ceil(position))))
    )

    preceding_count = F.sum("n").over(
        Window.partitionBy(search_keys).orderBy("low")
    ) - F.col("n")
    contains_rank = (F.col("rank") - F.col("below")).between(0, F.col("n") - 1)
    is_unresolved = F.col("low") < F.col("high")
    join_keys = [
        *(key for key in group_spec.keys if key in group_spec.parts),
        "measure",
        "parent",
    ]
    resolved = []
    while True:
        target_cells = stage(
            cells.withColumn("below", F.col("below") + preceding_count).filter(
                contains_rank
            )
        )
        resolved.append(target_cells.filter(~is_unresolved).select(*search_keys, "low"))
        spans = (
            target_cells.filter(is_unresolved)
            .groupBy("measure")
            .agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.max("n").alias("n"),
            )
            .collect()
        )
        if not spans:
            return reduce(DataFrame.unionByName, resolved)

        # Resolved columns are pruned from the scan, and a cheap range filter drops most other values.
        candidates = _unpivot_values_in_spans(
            rows, group_spec, measures, {span.measure: span[1:3] for span in spans}
        )
        parents = target_cells.filter(is_unresolved).select(
            *search_keys, "below", F.col("cell").alias("parent")
        )
        matched = skew_join(
            candidates.withColumn("parent", grid), parents, join_keys, "left_semi"
        )
        exact_grid = F.col("value")
        grid = (
            exact_grid
            if max(span.n for span in spans) <= _MOST_CELLS
            else next(grids, exact_grid)
        )
        cells = group_spec.count_cells(matched, grid).join(
            parents, [*series_keys, "parent"]
        )


def _unpivot_values_in_spans(
    rows: DataFrame,
    group_spec: _GroupSpec,
    measures: Sequence[str],
    spans: Mapping[int, Sequence[float]],
) -> DataFrame:
    """Unpivot to one row per value within its measure's span. ``measure`` holds the measure's index."""
    indices, (lower_bounds, upper_bounds) = list(spans), zip(
        *spans.values(), strict=True
    )

    def get_by_position(items: Sequence[float], dtype: str) -> Column:
        return string_array_literal([repr(item) for item in items]).cast(
            f"array<{dtype}>"
        )[F.col("position")]

    values = unpivot_by_position(
        rows, group_spec.parts, [measures[index] for index in indices]
    )
    in_span = F.col("value").between(
        get_by_position(lower_bounds, "double"), get_by_position(upper_bounds, "double")
    )
    return values.filter(in_span).withColumn("measure", get_by_position(indices, "int"))
