"""Data quality checks for incoming feeds and audits of the stored tables."""

from touchledger.quality.audits import (
    duplicate_tracking_audit,
    profile_comparison,
    referential_audit,
    revenue_reconciliation,
    time_text_check,
    unweighted_channels,
)
from touchledger.quality.feeds import (
    feed_lateness_profile,
    primary_key_check,
    required_columns_check,
)

__all__ = [
    "duplicate_tracking_audit",
    "feed_lateness_profile",
    "primary_key_check",
    "profile_comparison",
    "referential_audit",
    "required_columns_check",
    "revenue_reconciliation",
    "time_text_check",
    "unweighted_channels",
]
