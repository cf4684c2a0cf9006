"""Jobs that process requests to and replies from an external scoring service."""

from touchledger.exchange.replies import (
    remote_score_comparison,
    remote_scores_upsert,
    scoring_replies_unpack,
    scoring_retry_queue,
)
from touchledger.exchange.requests import (
    journeys_union,
    scoring_requests_export,
    supplied_journeys_read,
    supplied_journeys_scoring,
)

__all__ = [
    "journeys_union",
    "remote_score_comparison",
    "remote_scores_upsert",
    "scoring_replies_unpack",
    "scoring_requests_export",
    "scoring_retry_queue",
    "supplied_journeys_read",
    "supplied_journeys_scoring",
]
