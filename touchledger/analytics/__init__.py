"""Reports on channels, journeys, spend and audiences, using the corrected attribution rules."""

from touchledger.analytics.audiences import (
    approx_audience_overlap,
    approx_channel_reach,
    approx_heavy_users,
    automated_traffic_suspects,
    frequency_response,
)
from touchledger.analytics.channels import (
    channel_period_rollup,
    new_vs_repeat_report,
    roas_confidence_intervals,
    rolling_channel_metrics,
    weekly_channel_ranking,
)
from touchledger.analytics.credit_rules import (
    attribution_model_comparison,
    channel_phase_credit,
    exclusive_journey_attribution,
    shapley_attribution,
    time_decay_attribution,
    weights_what_if,
)
from touchledger.analytics.paths import (
    assisted_conversions,
    channel_pair_affinity,
    channel_transitions,
    journey_summary,
    top_conversion_paths,
)
from touchledger.analytics.redistributed import (
    channel_report_redistributed,
    redistribute_any,
    redistribute_earlier,
    redistribute_later,
)
from touchledger.analytics.spend import (
    acquisition_cohort_payback,
    order_marketing_cost,
    spend_anomalies,
    unconverted_spend,
)
from touchledger.analytics.timing import (
    approx_lag_quantiles,
    conversion_lag_curve,
    lookback_sensitivity,
)

__all__ = [
    "acquisition_cohort_payback",
    "approx_audience_overlap",
    "approx_channel_reach",
    "approx_heavy_users",
    "approx_lag_quantiles",
    "assisted_conversions",
    "attribution_model_comparison",
    "automated_traffic_suspects",
    "channel_pair_affinity",
    "channel_period_rollup",
    "channel_phase_credit",
    "channel_report_redistributed",
    "channel_transitions",
    "conversion_lag_curve",
    "exclusive_journey_attribution",
    "frequency_response",
    "journey_summary",
    "lookback_sensitivity",
    "new_vs_repeat_report",
    "order_marketing_cost",
    "redistribute_any",
    "redistribute_earlier",
    "redistribute_later",
    "roas_confidence_intervals",
    "rolling_channel_metrics",
    "shapley_attribution",
    "spend_anomalies",
    "time_decay_attribution",
    "top_conversion_paths",
    "unconverted_spend",
    "weekly_channel_ranking",
    "weights_what_if",
]
