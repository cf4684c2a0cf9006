"""Structured Streaming jobs that incrementally update tables from the feeds."""

from touchledger.streaming.audience import stream_open_journeys
from touchledger.streaming.ingest import stream_journey_join, stream_session_ingest
from touchledger.streaming.monitors import stream_hourly_traffic, stream_reply_monitor
from touchledger.streaming.reports import (
    stream_channel_report,
    stream_channel_spend,
    stream_conversion_attribution,
)

__all__ = [
    "stream_channel_report",
    "stream_channel_spend",
    "stream_conversion_attribution",
    "stream_hourly_traffic",
    "stream_journey_join",
    "stream_open_journeys",
    "stream_reply_monitor",
    "stream_session_ingest",
]
