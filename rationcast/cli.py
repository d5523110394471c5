"""Run forecasting jobs that read tables from a data folder and write to a project folder."""

import argparse
import posixpath
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rationcast.columns import MissingColumnsError
from rationcast.model.demand import DemandModel
from rationcast.model.forest import DEFAULT_FOREST, ForestSettings
from rationcast.model.studies import study_table
from rationcast.operators import allocation, panel
from rationcast.operators.features import HistoryModeError
from rationcast.plans import (
    backfill,
    cycle,
    dashboard,
    ingest,
    partner_plans,
    predict,
    prepare,
    refresh,
    shipments,
    train,
)
from rationcast.plans.layout import Layout
from rationcast.queries.catalog import all_queries
from rationcast.session import build_session
from rationcast.settings import HOLDOUT_START, RISK_LEVELS, HistoryMode
from rationcast.sources import inputs, outputs, schemas
from rationcast.sources.keyed_table import open_table
from rationcast.sources.workspace import get_shared_folder
from rationcast.streaming import field, records, weather
from rationcast.streaming.runner import StreamJob, watch_folder

_DISPLAY_ROWS = 20


@dataclass(frozen=True)
class _RunContext:
    """Spark session, arguments and input/output paths for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def layout(self) -> Layout:
        overrides = {
            attr.name: getattr(self.args, attr.name, None) for attr in fields(Layout)
        }
        if overrides["district_plan"] and not overrides["circle_predictions"]:
            plan_dir = posixpath.dirname(overrides["district_plan"].rstrip("/"))
            overrides["circle_predictions"] = posixpath.join(
                plan_dir, "circle_predictions"
            )
        return replace(
            Layout.under(self.args.project), **{k: v for k, v in overrides.items() if v}
        )

    @property
    def forest(self) -> ForestSettings:
        if self.args.tuned:
            return train.tuned_settings(self.spark, self.layout.forest_settings)
        return DEFAULT_FOREST

    def path(self, table: str) -> str:
        return getattr(self.args, table) or inputs.table_path(self.args.data, table)

    def read(self, table: str) -> DataFrame:
        if table == "flood_records":
            return inputs.read_records(self.spark, self.path(table))
        return inputs.read_input(
            self.spark, self.path(table), schemas.INPUT_TABLES[table]
        )

    def watch(self, table: str) -> DataFrame:
        schema = schemas.INPUT_TABLES[table]
        return watch_folder(
            self.spark, self.path(table), schema, self.args.files_per_batch
        )


def _prepare(run: _RunContext) -> None:
    """Build the training table and next month's forecast input; quarantine invalid records."""
    sources = run.read("flood_records"), run.read("district_centroids")
    prepare.prepare(*sources, run.layout, run.args.history)


def _train(run: _RunContext) -> DataFrame:
    """Train and evaluate the model on the stored training table."""
    return train.train(run.spark, run.layout, run.forest, run.args.holdout_start)


def _tune(run: _RunContext) -> DataFrame:
    """Tune the forest's depth and leaf size for later use with --tuned."""
    return train.tune(
        study_table(run.read("flood_records")), run.layout.forest_settings
    )


def _summarize_plan(plan_df: DataFrame) -> DataFrame:
    columns = ["date", "district", "predicted_kits", "shortage_kits", "risk_level"]
    return allocation.sort_by_need(plan_df).select(*columns)


def _predict(run: _RunContext) -> DataFrame:
    """Build next month's plan with the saved model under the stress scenario."""
    return _summarize_plan(predict.predict(run.spark, run.layout))


def _live(run: _RunContext) -> DataFrame:
    """Build next month's plan with the saved model, live bulletins and stock counts."""
    sources = run.read("weather_bulletins"), run.read("stock_counts")
    return _summarize_plan(predict.predict_live(*sources, run.layout))


def _cycle(run: _RunContext) -> DataFrame:
    """Prepare, train and predict, skipping the stages that are up to date."""
    source_paths = run.path("flood_records"), run.path("district_centroids")
    return cycle.run_cycle(
        run.spark, *source_paths, run.layout, run.forest, mode=run.args.history
    )


def _plan_estimates(run: _RunContext) -> None:
    """Build a plan for every month with partner estimates, without using a model."""
    estimates_df = run.read("partner_estimates")
    partner_plans.quarantine_estimates(estimates_df, run.layout.rejected_estimates)
    partner_plans.publish_plan(estimates_df, run.read("district_centroids"), run.layout)


def _republish(run: _RunContext) -> DataFrame:
    """Update the published plans table from the latest estimates and list the changes."""
    sources = run.read("partner_estimates"), run.read("district_centroids")
    plan_df = allocation.district_plan(partner_plans.build_circle_estimates(*sources))
    return partner_plans.republish(
        plan_df, run.layout.published_plans, run.layout.plan_changes
    )


def _validate(run: _RunContext) -> DataFrame:
    """Validate the stored training table, the plan and their source records."""
    return dashboard.validate(run.read("flood_records"), run.layout)


def _dashboard(run: _RunContext) -> DataFrame:
    """Refresh the dashboard tables from the stored outputs."""
    return dashboard.refresh_dashboard(run.spark, run.layout)


def _view(run: _RunContext) -> DataFrame:
    """Write a dashboard view filtered by district, risk level and month."""
    filters = (
        run.args.districts,
        run.args.risk_levels,
        run.args.month,
        run.args.history_district,
    )
    view_df = dashboard.build_dashboard_view(run.spark, run.layout, *filters)
    published_df = outputs.publish_parquet(view_df, f"{run.layout.dashboard}/selection")
    cols = [
        "section",
        "place",
        "district",
        "forecast_scenario",
        "predicted_kits",
        "shortage_kits",
    ]
    summary_df = published_df.filter("section IN ('totals', 'top')").select(*cols)
    return summary_df.sort("section", "place", ascending=[False, True])


def _ship(run: _RunContext) -> DataFrame:
    """Plan transfers of surplus kits for the stored plan's latest month."""
    sources = run.read("stock_counts"), run.read("transport_links")
    return shipments.plan_shipments(*sources, run.layout)


def _ingest(run: _RunContext) -> DataFrame:
    """Ingest newly delivered CSV files."""
    store = ingest.DeliveryStore.under(run.spark, run.layout.deliveries)
    lines_df = inputs.read_delivery_lines(run.spark, run.path("delivery_lines"))
    ingest.ingest(lines_df, store, force=run.args.force)
    return store.loaded_files.read()


def _merge(run: _RunContext) -> DataFrame:
    """Merge ingested deliveries into the panel table, seeding it from flood records if missing."""
    table = ingest.panel_table(run.spark, run.layout.panel)
    deliveries_df = ingest.DeliveryStore.under(
        run.spark, run.layout.deliveries
    ).accepted.read()
    if not table.exists():
        table.replace(ingest.to_stored_panel(run.read("flood_records")))
    return ingest.merge_deliveries(deliveries_df, table).groupBy("outcome").count()


def _refresh(run: _RunContext) -> DataFrame:
    """Incrementally update the training table with new records."""
    sources = run.read("flood_records"), run.read("district_centroids")
    path = run.layout.refreshed_training_table
    mode = run.args.history
    return (
        refresh.refresh_training_table(*sources, path, mode).groupBy("status").count()
    )


def _backfill(run: _RunContext) -> None:
    """Backfill the stress scenario archive for past months from the stored training table."""
    df = inputs.read_stage_table(
        run.spark, run.layout.training_table, schemas.TRAINING_TABLE
    )
    archive_path = run.layout.scenario_archive
    backfill.backfill_scenarios(
        df, archive_path, run.args.first_month, redo=run.args.redo
    )


def _build_rescoring_job(run: _RunContext, root: str) -> StreamJob:
    scenario_df = predict.stored_forecast_input(run.spark, run.layout)
    model = DemandModel.load(run.spark, run.layout.model)
    # Version the stream root so that a new model or forecast input reprocesses all bulletins.
    paths = run.layout.model, run.layout.forecast_input
    model_version, input_version = (
        outputs.resolve_version(run.spark, path).number for path in paths
    )
    root = f"{root}/model-{model_version}-input-{input_version}"
    return weather.rescore_circles(
        run.watch("weather_bulletins"), scenario_df, model, root
    )


def _build_alerts_job(run: _RunContext, root: str) -> StreamJob:
    plan_df = outputs.read_csv(
        run.spark, run.layout.district_plan, schemas.DISTRICT_PLAN
    )
    latest_plan_df = plan_df.filter(plan_df["date"] == panel.last_month(plan_df))
    return field.build_stock_alerts_job(run.watch("stock_counts"), latest_plan_df, root)


_STREAMS: dict[str, Callable[[_RunContext, str], StreamJob]] = {
    "panel": lambda run, root: records.build_panel_upsert_job(
        run.watch("flood_records"), root
    ),
    "history": lambda run, root: records.district_history(
        run.watch("flood_records"), root
    ),
    "features": lambda run, root: records.build_latest_features_job(
        run.watch("flood_records"), root
    ),
    "accuracy": lambda run, root: records.build_estimate_accuracy_job(
        run.watch("partner_estimates"), run.watch("flood_records"), root
    ),
    "overrides": lambda run, root: weather.bulletin_overrides(
        run.watch("weather_bulletins"), root
    ),
    "rescoring": _build_rescoring_job,
    "alerts": _build_alerts_job,
    "reports": lambda run, root: field.build_daily_reports_job(
        run.watch("field_reports"), root
    ),
}


def _stream(run: _RunContext) -> None:
    """Run a streaming job that watches its input folders for new Parquet files."""
    job = _STREAMS[run.args.name](run, f"{run.layout.streams}/{run.args.name}")
    job = replace(job, batches_between_compactions=run.args.compact_after)
    job.start(run.args.interval).awaitTermination()


def _query(run: _RunContext) -> DataFrame:
    """Run a predefined query against a data folder."""
    result_df = all_queries()[run.args.name](run.spark, run.args.data)
    return outputs.publish_csv(result_df, run.args.csv) if run.args.csv else result_df


def _export(run: _RunContext) -> None:
    """Export a stored Parquet table as CSV with a header, for use in other tools."""
    outputs.publish_csv(open_table(run.spark, run.args.table).read(), run.args.csv)


def _compact(run: _RunContext) -> None:
    """Compact a table's change sets into one version and list the superseded folders."""
    open_table(run.spark, run.args.table).compact()
    _superseded(run)


def _superseded(run: _RunContext) -> None:
    """List an output's folders that contain only superseded versions."""
    for folder in outputs.superseded_folders(run.spark, run.args.table):
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rationcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    def add_job(name: str, action: Callable, *paths: str) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        subparser.add_argument("--project", required=True, help="folder of the outputs")
        if any(path in schemas.INPUT_TABLES for path in paths):
            subparser.add_argument(
                "--data", default=".", help="folder of the input tables"
            )
        for path in paths:
            folder = "data" if path in schemas.INPUT_TABLES else "project"
            option = f"--{path.replace('_', '-')}"
            subparser.add_argument(
                option, metavar="PATH", help=f"if not in the {folder} folder"
            )
        return subparser

    raw_inputs = ("flood_records", "district_centroids")
    estimate_inputs = ("partner_estimates", "district_centroids")
    scoring_paths = ("forecast_input", "model", "district_plan", "circle_predictions")
    stream_inputs = (
        "flood_records",
        "partner_estimates",
        "weather_bulletins",
        "stock_counts",
    )
    history_kwargs = {
        "type": HistoryMode,
        "choices": list(HistoryMode),
        "default": "current_row",
    }
    tuned_kwargs = {"action": "store_true", "help": "use the settings that tune chose"}
    month_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-01"}

    cycle_cmd = add_job("cycle", _cycle, *raw_inputs)
    cycle_cmd.add_argument("--history", **history_kwargs)
    cycle_cmd.add_argument("--tuned", **tuned_kwargs)
    prepare_cmd = add_job(
        "prepare", _prepare, *raw_inputs, "training_table", "forecast_input"
    )
    prepare_cmd.add_argument("--history", **history_kwargs)
    train_cmd = add_job("train", _train, "training_table", "model")
    train_cmd.add_argument("--holdout-start", default=HOLDOUT_START, **month_kwargs)
    train_cmd.add_argument("--tuned", **tuned_kwargs)
    add_job("predict", _predict, *scoring_paths)
    add_job("live", _live, "weather_bulletins", "stock_counts", *scoring_paths)
    add_job("tune", _tune, "flood_records")
    add_job(
        "plan-estimates",
        _plan_estimates,
        *estimate_inputs,
        "district_plan",
        "circle_predictions",
    )
    add_job("republish", _republish, *estimate_inputs)
    add_job("validate", _validate, "flood_records", "training_table", "district_plan")
    add_job(
        "dashboard",
        _dashboard,
        "district_plan",
        "training_table",
        "metrics",
        "feature_importance",
    )
    view_cmd = add_job("view", _view, "district_plan", "training_table")
    view_cmd.add_argument(
        "--districts", nargs="*", metavar="NAME", help="by default all"
    )
    view_cmd.add_argument(
        "--risk-levels", nargs="*", choices=RISK_LEVELS, default=list(RISK_LEVELS)
    )
    view_cmd.add_argument(
        "--month", help="by default the plan's latest", **month_kwargs
    )
    view_cmd.add_argument(
        "--history-district", metavar="NAME", help="by default the first by name"
    )
    add_job("ship", _ship, "stock_counts", "transport_links", "district_plan")
    ingest_cmd = add_job("ingest", _ingest, "delivery_lines")
    ingest_cmd.add_argument(
        "--force", action="store_true", help="load known files again"
    )
    add_job("merge", _merge, "flood_records")
    add_job("refresh", _refresh, *raw_inputs).add_argument(
        "--history", **history_kwargs
    )
    backfill_cmd = add_job("backfill", _backfill, "training_table")
    backfill_cmd.add_argument("--first-month", default=HOLDOUT_START, **month_kwargs)
    backfill_cmd.add_argument("--redo", nargs="+", default=[], **month_kwargs)

    stream_cmd = add_job(
        "stream", _stream, *stream_inputs, "field_reports", "model", "streams"
    )
    stream_cmd.add_argument("name", choices=list(_STREAMS))
    stream_cmd.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    stream_cmd.add_argument(
        "--compact-after",
        type=int,
        default=StreamJob.batches_between_compactions,
        help="batches after which the job's tables are rewritten",
    )

    query_cmd = add_command("query", _query)
    query_cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("--data", default=".", help="folder of the input tables")
    query_cmd.add_argument(
        "--csv", metavar="PATH", help="publish the whole answer there"
    )
    export_cmd = add_command("export", _export)
    export_cmd.add_argument("table")
    export_cmd.add_argument("csv")
    add_command("compact", _compact).add_argument("table")
    add_command("superseded", _superseded).add_argument("table", metavar="output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result, if any."""
    args = _parser().parse_args(argv)
    spark = spark or build_session("rationcast")
    # Fail fast if the cluster has no shared folder, rather than after the first long stage.
    get_shared_folder(spark)
    try:
        result_df = args.action(_RunContext(spark, args))
    except (
        FileExistsError,
        FileNotFoundError,
        HistoryModeError,
        MissingColumnsError,
    ) as exc:
        sys.exit(f"rationcast: {exc}")
    if result_df is not None:
        result_df.show(_DISPLAY_ROWS, truncate=40)
