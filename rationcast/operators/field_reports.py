"""Aggregate reports from local contacts. Each holds a cumulative total for its circle and month."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rationcast.columns import CIRCLE_MONTH, DISTRICT_MONTH
from rationcast.functions.months import month_start
from rationcast.functions.numbers import kits_for_population
from rationcast.functions.text import normalize_district_name, is_not_blank
from rationcast.operators.latest import keep_latest

LATENESS_THRESHOLD = timedelta(hours=24)


def aggregate_reported_demand(reports: DataFrame) -> DataFrame:
    """Sum reported demand per month and district, using each circle's latest valid report."""
    people = F.col("people_affected")
    valid_df = reports.filter(
        F.col("observed_at").isNotNull()
        & is_not_blank("object_id")
        & is_not_blank("district")
        & (people >= 0)
    ).withColumns(
        {
            "date": month_start("observed_at"),
            "district": normalize_district_name("district"),
        }
    )
    latest_df = keep_latest(valid_df, CIRCLE_MONTH, ["observed_at", "report_id"])
    return latest_df.groupBy(*DISTRICT_MONTH).agg(
        F.count("*").alias("reporting_circles"),
        F.sum(people).alias("reported_people"),
        F.sum(kits_for_population(people)).alias("reported_kits"),
    )


def extract_report_facts(reports: DataFrame) -> DataFrame:
    """Extract the inputs for daily metrics from reports that have a district and an event time."""
    observed_at = F.col("observed_at")
    people = F.col("people_affected")
    return reports.filter(observed_at.isNotNull() & is_not_blank("district")).select(
        "report_id",
        normalize_district_name("district").alias("district"),
        observed_at.cast("date").alias("report_day"),
        (F.col("received_at") > observed_at + F.lit(LATENESS_THRESHOLD)).alias(
            "is_late"
        ),
        F.when(people >= 0, people).alias("people"),
    )


def aggregate_daily_metrics(facts: DataFrame) -> DataFrame:
    """Compute counts and peaks per district and day. Expects one fact row per report."""
    return facts.groupBy("district", "report_day").agg(
        F.count("*").alias("reports"),
        F.count_if("is_late").alias("late_reports"),
        F.count_if(F.col("people") > 0).alias("flood_reports"),
        F.max("people").alias("peak_people"),
        kits_for_population(F.max("people")).alias("peak_kits"),
    )
