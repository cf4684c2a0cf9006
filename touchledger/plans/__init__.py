"""The attribution batch, its intermediate results, and maintenance jobs that update its outputs."""

from touchledger.plans.batch import (
    attribution_run,
    attribution_run_corrected,
    channel_metrics_export,
    channel_report,
    channel_report_corrected,
    customer_journeys,
    customer_journeys_corrected,
    journey_attribution,
    journey_attribution_corrected,
    warehouse_refresh_run,
)
from touchledger.plans.maintenance import (
    attribution_incremental_merge,
    report_cost_restatement,
    report_daily_backfill,
)
from touchledger.plans.views import (
    channel_metrics,
    channel_metrics_corrected,
    score_breakdown,
    score_breakdown_corrected,
    session_contributions,
    session_contributions_corrected,
)

__all__ = [
    "attribution_incremental_merge",
    "attribution_run",
    "attribution_run_corrected",
    "channel_metrics",
    "channel_metrics_corrected",
    "channel_metrics_export",
    "channel_report",
    "channel_report_corrected",
    "customer_journeys",
    "customer_journeys_corrected",
    "journey_attribution",
    "journey_attribution_corrected",
    "report_cost_restatement",
    "report_daily_backfill",
    "score_breakdown",
    "score_breakdown_corrected",
    "session_contributions",
    "session_contributions_corrected",
    "warehouse_refresh_run",
]
