"""Queries that build the district plan from partner estimates and derive planning reports."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rationcast.columns import DISTRICT_MONTH, TARGET
from rationcast.concurrency import run_concurrently
from rationcast.operators import (
    allocation,
    estimates,
    evaluation,
    field_reports,
    panel,
    playbook,
    reports,
    scenario,
)
from rationcast.plans import dashboard, partner_plans, prepare
from rationcast.plans.layout import Layout
from rationcast.queries import starting_points as start
from rationcast.settings import AT_RISK_LEVELS
from rationcast.sources.inputs import read_table
from rationcast.sources.outputs import publish_json, read_parquet
from rationcast.sources.workspace import scratch_path, stage


def finalize_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one integer kit estimate per circle-month and quarantine invalid estimates."""
    raw_df = start.load_raw_estimates(spark, data_dir)
    partner_plans.quarantine_estimates(raw_df, scratch_path(spark, "quarantine"))
    return partner_plans.build_circle_estimates(
        raw_df, start.load_centroids(spark, data_dir)
    )


def allocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the plan per district-month: demand, bounds, risk, stock, shortage and action."""
    source_dfs = start.load_raw_estimates(spark, data_dir), start.load_centroids(
        spark, data_dir
    )
    return partner_plans.publish_plan(*source_dfs, start.create_scratch_layout(spark))


def republish_revised_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the initial plans using revised estimates and return the changes per district."""
    raw_df = start.load_raw_estimates(spark, data_dir)
    centroids_df = start.load_centroids(spark, data_dir)
    path = scratch_path(spark, "published_plans")

    def build_plan(estimates_df: DataFrame) -> DataFrame:
        return allocation.district_plan(
            panel.with_coordinates(estimates_df, centroids_df)
        )

    _, revised_plan_df = run_concurrently(
        spark,
        lambda: partner_plans.plan_table(spark, path).replace(
            build_plan(estimates.get_first_estimates(raw_df))
        ),
        lambda: build_plan(estimates.get_final_estimates(raw_df)),
    )
    return partner_plans.republish(
        revised_plan_df, path, scratch_path(spark, "plan_changes")
    )


def baseline_shortage_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next month's district shortages from each circle's P90 demand, without a model."""
    demand_df = scenario.compute_stress_demand(
        start.stage_panel(spark, data_dir, TARGET)
    )
    plan_df = allocation.district_plan(demand_df, allocation.SCENARIO_NOTE).select(
        "district",
        "date",
        "revenue_circles",
        "predicted_kits",
        "risk_level",
        "current_stock_kits",
        "shortage_kits",
    )
    return reports.with_place_by_need(plan_df)


def risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's risk thresholds and district counts per risk level."""
    totals_df = allocation.aggregate_by_district(
        estimates.get_final_estimates(start.load_raw_estimates(spark, data_dir))
    )
    return allocation.summarize_risk(stage(totals_df.select("date", "predicted_kits")))


def priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's High and Medium risk districts by supply priority."""
    value_columns = [
        "risk_level",
        "predicted_kits",
        "current_stock_kits",
        "shortage_kits",
    ]
    plan_df = start.build_estimate_plan(spark, data_dir).select(
        *DISTRICT_MONTH, *value_columns
    )
    return playbook.build_priority_list(plan_df).select(
        *DISTRICT_MONTH, "place", *value_columns
    )


def playbook_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operational decision for each district-month."""
    return allocation.with_decision(start.build_estimate_plan(spark, data_dir)).select(
        *DISTRICT_MONTH, "risk_level", "predicted_kits", "shortage_kits", "decision"
    )


def priority_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest month's at-risk districts by demand, weather and road access."""
    latest_df = panel.get_latest_records(start.records(spark, data_dir))
    return playbook.rank_by_signals(start.build_latest_plan(spark, data_dir), latest_df)


def field_report_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-risk districts whose field-reported demand exceeds the plan's upper bound."""
    reported_df = field_reports.aggregate_reported_demand(
        read_table(spark, data_dir, "field_reports")
    )
    return playbook.find_contradicted_districts(
        start.build_estimate_plan(spark, data_dir), reported_df
    )


def filter_plan(
    spark: SparkSession,
    data_dir: str,
    districts: Collection[str] | None = None,
    risk_levels: Collection[str] = AT_RISK_LEVELS,
    month: date | None = None,
) -> DataFrame:
    """Filter the plan, defaulting to the latest month's at-risk districts that have a centroid."""
    plan_df = (
        start.build_estimate_plan(spark, data_dir)
        if month
        else start.build_latest_plan(spark, data_dir)
    )
    selected_districts = (
        start.load_centroids(spark, data_dir) if districts is None else districts
    )
    return reports.select_plan(
        plan_df, selected_districts, risk_levels, month or panel.last_month(plan_df)
    ).select(
        *DISTRICT_MONTH,
        "revenue_circles",
        "population",
        "predicted_kits",
        "lower_bound_kits",
        "upper_bound_kits",
        "risk_level",
        "current_stock_kits",
        "shortage_kits",
        "recommended_action",
    )


def plan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPI totals for each month and combination of risk levels."""
    return reports.headlines_by_risk_choice(start.build_estimate_plan(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the district and month filter options for the plan."""
    return reports.filter_choices(
        estimates.get_final_estimates(start.load_raw_estimates(spark, data_dir))
    )


def top_predicted_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 districts by predicted demand for each month."""
    return reports.top_need(start.build_estimate_plan(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranked forecast table for the latest month."""
    return reports.forecast_table(start.build_latest_plan(spark, data_dir))


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand map's coordinates and bubble sizes for each month."""
    plan_df = start.build_estimate_plan(spark, data_dir)
    return reports.map_points(
        panel.with_coordinates(plan_df, start.load_centroids(spark, data_dir))
    )


def _create_planned_project(spark: SparkSession, data_dir: str) -> Layout:
    """Create a project directory with a published training table and plan."""
    layout = start.create_scratch_layout(spark)
    centroids_df = start.load_centroids(spark, data_dir)
    run_concurrently(
        spark,
        lambda: prepare.prepare_training(
            start.records(spark, data_dir), centroids_df, layout
        ),
        lambda: partner_plans.publish_plan(
            start.load_raw_estimates(spark, data_dir), centroids_df, layout
        ),
    )
    return layout


def validate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation report for the published training table, plan and source records."""
    return dashboard.validate(
        start.records(spark, data_dir), _create_planned_project(spark, data_dir)
    )


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard for a project without a model and return its monthly KPIs."""
    layout = _create_planned_project(spark, data_dir)
    estimates_df = estimates.get_final_estimates(
        start.load_raw_estimates(spark, data_dir)
    )
    evaluation_df = evaluation.join_outcomes(
        estimates_df, read_parquet(spark, layout.training_table)
    )
    publish_json(evaluation.compute_accuracy_metrics(evaluation_df), layout.metrics)
    return dashboard.refresh_dashboard(spark, layout)


def dashboard_for_selection(
    spark: SparkSession,
    data_dir: str,
    districts: Collection[str] | None = None,
    risk_levels: Collection[str] = AT_RISK_LEVELS,
    month: date | None = None,
    history_district: str | None = None,
) -> DataFrame:
    """Build the label, totals, table, top 10, map and one district's history for ``filter_plan``."""
    selected_districts = (
        start.load_centroids(spark, data_dir) if districts is None else districts
    )
    layout = _create_planned_project(spark, data_dir)
    return dashboard.build_dashboard_view(
        spark, layout, selected_districts, risk_levels, month, history_district
    )
