"""Layout of job outputs within a project directory."""

from dataclasses import dataclass, fields
from typing import Self


@dataclass(frozen=True)
class Layout:
    """Paths of all outputs. Create with ``under`` and override individual paths as needed."""

    training_table: str
    forecast_input: str
    model: str
    metrics: str
    holdout_predictions: str
    feature_importance: str
    circle_predictions: str
    district_plan: str
    live_forecast_input: str
    manifest: str
    check_report: str
    dashboard: str
    transfers: str
    supply_groups: str
    forest_settings: str
    rejected_records: str
    rejected_estimates: str
    published_plans: str
    plan_changes: str
    deliveries: str
    panel: str
    refreshed_training_table: str
    scenario_archive: str
    streams: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Create a layout with each output in a subdirectory of ``root`` named after its field."""
        return cls(*(f"{root.rstrip('/')}/{field.name}" for field in fields(cls)))
