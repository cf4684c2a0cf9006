"""Models fitted to the data: attribution, weights, identity, propensity and budgets."""

from touchledger.models.budget import budget_reallocation, channel_spend_forecast
from touchledger.models.exposure import channel_conversion_effects
from touchledger.models.identity import identity_stitching, stitched_channel_metrics
from touchledger.models.markov import markov_removal_attribution
from touchledger.models.media_mix import media_mix_model
from touchledger.models.propensity import conversion_propensity
from touchledger.models.segments import journey_segments
from touchledger.models.weights import learn_channel_weights, weight_self_calibration

__all__ = [
    "budget_reallocation",
    "channel_conversion_effects",
    "channel_spend_forecast",
    "conversion_propensity",
    "identity_stitching",
    "journey_segments",
    "learn_channel_weights",
    "markov_removal_attribution",
    "media_mix_model",
    "stitched_channel_metrics",
    "weight_self_calibration",
]
