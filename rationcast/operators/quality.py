"""Data quality audits of source records and validation of stored outputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rationcast.columns import (
    CIRCLE_MONTH,
    MEASURES,
    RECORD_VERSION,
    SOURCE_KEYS,
    TARGET,
    find_missing_columns,
)
from rationcast.functions.months import calendar_months_between
from rationcast.functions.numbers import total
from rationcast.operators.panel import (
    clean_values,
    coerce_measures,
    deduplicate_records,
    has_valid_keys,
    last_month,
    coordinates_or_default,
    get_valid_rows,
)
from rationcast.operators.shapes import (
    unpivot_by_position,
    replace_positions_with_names,
)

MINIMUM_TRAINING_ROWS = 10_000

# Columns that a stored table needs in order to be usable downstream.
REQUIRED_TRAINING_COLUMNS = (TARGET, "population_affected_total")
REQUIRED_PLAN_COLUMNS = (
    "date",
    "district",
    "predicted_kits",
    "risk_level",
    "shortage_kits",
    "recommended_action",
)


def summarize_rejections(rejected: DataFrame) -> DataFrame:
    """Return one row per rejected record, with its raw keys and number of copies."""
    return rejected.groupBy("record_id", *SOURCE_KEYS, "reason").agg(
        F.count("*").alias("copies")
    )


def audit_coercions(
    records: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count each measure's values by category, separating true zeros from zero-filled values."""
    was_null = F.expr(f"array({', '.join(f'{name} IS NULL' for name in measures)})")
    deduplicated = deduplicate_records(records).withColumn("was_null", was_null)
    values = unpivot_by_position(
        coerce_measures(deduplicated, measures, default=None), ["was_null"], measures
    )
    value = F.col("value")
    is_source_null = F.get("was_null", "position")
    categories = {
        "null_values": is_source_null,
        "unreadable_values": value.isNull() & ~is_source_null,
        "negative_values": value < 0,
        "zero_values": value == 0,
        "positive_values": value > 0,
    }
    counts = values.groupBy("position").agg(
        *(F.count_if(condition).alias(name) for name, condition in categories.items()),
        F.avg(value.isNull().cast("int")).alias("zero_filled_share"),
    )
    return replace_positions_with_names(counts, measures, "measure").fillna(
        0, list(categories)
    )


def find_duplicate_circle_months(records: DataFrame) -> DataFrame:
    """Find circle-months with multiple valid rows and flag those with conflicting demand."""
    by_version = clean_values(get_valid_rows(records)).groupBy(
        *CIRCLE_MONTH, *RECORD_VERSION, TARGET
    )
    latest = F.max(F.struct(*RECORD_VERSION, TARGET))
    min_kits, max_kits = F.min(TARGET), F.max(TARGET)
    return (
        by_version.count()
        .groupBy(*CIRCLE_MONTH)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            latest["record_id"].alias("kept_record_id"),
            latest[TARGET].alias("kept_kits"),
            min_kits.alias("least_kits"),
            max_kits.alias("most_kits"),
            (min_kits != max_kits).alias("conflict"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_panel_gaps(records: DataFrame) -> DataFrame:
    """Find runs of missing months between a circle's first row and the panel's latest month."""
    panel_end = F.add_months(last_month(get_valid_rows(records)), 1)
    next_date = F.lead("date").over(Window.partitionBy("object_id").orderBy("date"))
    intervals = deduplicate_records(records).select(
        "object_id",
        "district",
        F.add_months("date", 1).alias("gap_start"),
        next_date.alias("next"),
    )
    intervals = intervals.withColumn("resumes", F.coalesce("next", panel_end))
    return intervals.filter(F.col("gap_start") < F.col("resumes")).select(
        "object_id",
        "gap_start",
        F.add_months("resumes", -1).alias("gap_end"),
        calendar_months_between("gap_start", "resumes").alias("missing_months"),
        "district",
        F.col("next").isNull().alias("still_open"),
    )


def compute_late_revision_impact(records: DataFrame) -> DataFrame:
    """Compare each month's demand as of the end of the following month with its final value."""
    is_on_time = F.col("received_at").cast("date") < F.add_months("date", 2)
    version = F.struct(*RECORD_VERSION)
    per_circle = (
        clean_values(get_valid_rows(records))
        .groupBy(*CIRCLE_MONTH)
        .agg(
            F.max_by(TARGET, F.when(is_on_time, version)).alias("timely"),
            F.max_by(TARGET, version).alias("final"),
        )
    )
    return per_circle.groupBy("date").agg(
        F.count("*").alias("circles"),
        F.count_if(F.col("timely").isNull()).alias("late_circles"),
        F.count_if(F.col("timely") != F.col("final")).alias("revised_circles"),
        total("timely").alias("timely_kits"),
        total("final").alias("final_kits"),
    )


def compute_centroid_coverage(panel: DataFrame, centroids: DataFrame) -> DataFrame:
    """Report each district's coordinates, circle count and demand, flagging default coordinates."""
    per_circle = panel.groupBy("district", "object_id").agg(F.sum(TARGET).alias(TARGET))
    districts = per_circle.groupBy("district").agg(
        F.count("*").alias("circles"), F.sum(TARGET).alias(TARGET)
    )
    return districts.join(centroids, "district", "left").select(
        "district",
        *coordinates_or_default(),
        F.col("latitude").isNull().alias("used_default"),
        "circles",
        TARGET,
    )


def _add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add missing columns as nulls, so that they fail a check instead of the job."""
    return df.withColumns(
        {name: F.lit(None) for name in find_missing_columns(df, columns)}
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    return df.groupBy(*CIRCLE_MONTH).count().filter(F.col("count") > 1)


def _compute_check_counts(df: DataFrame, **counts: Column) -> DataFrame:
    summary = df.agg(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return summary.unpivot([], list(counts), "check_name", "observed")


def check_outputs(
    training: DataFrame,
    plan: DataFrame,
    records: DataFrame,
    minimum_rows: int = MINIMUM_TRAINING_ROWS,
) -> DataFrame:
    """Return one row per check. ``training_rows`` must exceed the minimum; the rest count violations."""
    keys = [*CIRCLE_MONTH, "district"]
    training_with_keys = _add_missing_columns(training, keys)
    predicted_kits = F.col("predicted_kits").try_cast("double")
    row_count = F.count("*")
    checks = [
        _compute_check_counts(
            training_with_keys,
            training_rows=row_count,
            training_columns=F.lit(
                len(find_missing_columns(training, REQUIRED_TRAINING_COLUMNS))
            ),
            training_null_keys=F.count_if(F.greatest(*map(F.isnull, keys))),
        ),
        _compute_check_counts(
            _find_duplicate_keys(training_with_keys), training_repeated_keys=row_count
        ),
        _compute_check_counts(
            _add_missing_columns(plan, ["predicted_kits"]),
            plan_columns=F.lit(len(find_missing_columns(plan, REQUIRED_PLAN_COLUMNS))),
            plan_bad_predictions=F.count_if(
                predicted_kits.isNull() | (predicted_kits < 0)
            ),
        ),
        _compute_check_counts(
            records.filter(~has_valid_keys()), source_rejected_rows=row_count
        ),
        _compute_check_counts(
            _find_duplicate_keys(get_valid_rows(records)),
            source_repeated_keys=row_count,
        ),
    ]
    observed = F.col("observed")
    passed = F.when(
        F.col("check_name") == "training_rows", observed > minimum_rows
    ).otherwise(observed == 0)
    return reduce(DataFrame.unionByName, checks).withColumn("passed", passed)
