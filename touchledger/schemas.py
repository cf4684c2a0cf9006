"""Schemas of the tables that the jobs read and write: columns, types, keys and nullability."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"
WEIGHT = "decimal(9,4)"

# Maps each of the three purchase phases to the flag that qualifies a session for its credit.
PHASE_FLAGS = {
    "initializer": "impression_interaction",
    "holder": "holder_engagement",
    "closer": "closer_engagement",
}
PHASES = tuple(PHASE_FLAGS)
FLAGS = ("holder_engagement", "closer_engagement", "impression_interaction")


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark types, key and nullable columns.

    Rows are replaced by key. If ``unit`` names a key column, all rows that share a value in that
    column are replaced together.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    unit: str | None = None

    @property
    def replaced_by(self) -> list[str]:
        return [self.unit] if self.unit else list(self.key)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to the declared types."""
        return df.selectExpr(
            *[
                f"cast(`{column}` AS {dtype}) AS `{column}`"
                for column, dtype in self.types.items()
            ]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_columns = [
            f"cast(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self.types.items()
        ]
        return spark.range(1).selectExpr(*null_columns).where("false")


SESSIONS = Table(
    "session_sources",
    {
        "session_id": "string",
        "user_id": "string",
        "event_date": "string",
        "event_time": "string",
        "channel_name": "string",
        **dict.fromkeys(FLAGS, "int"),
    },
    key=("session_id",),
)
COSTS = Table(
    "session_costs",
    {"session_id": "string", "cost": MONEY},
    key=("session_id",),
    optional=("cost",),
)
CONVERSIONS = Table(
    "conversions",
    {
        "conv_id": "string",
        "user_id": "string",
        "conv_date": "string",
        "conv_time": "string",
        "revenue": MONEY,
    },
    key=("conv_id",),
)
INPUTS = (SESSIONS, COSTS, CONVERSIONS)

WEIGHTS = Table(
    "channel_weights",
    {"channel": "string", **{f"{phase}_weight": WEIGHT for phase in PHASES}},
    key=("channel",),
)
RULES = Table(
    "redistribution_rules",
    {
        "phase": "string",
        "direction": "string",
        "receive_threshold": WEIGHT,
        "redistribution_channel_labels": "array<string>",
    },
    key=("phase",),
)

SHARED_IDS = Table(
    "shared_user_ids",
    {"entry_id": "bigint", "user_id": "string", "reason": "string"},
    key=("entry_id",),
    optional=("user_id",),
)

JOURNEYS = Table(
    "customer_journeys",
    {
        "conversion_id": "string",
        "session_id": "string",
        "timestamp": "timestamp_ntz",
        "channel_label": "string",
        "holder_engagement": "int",
        "closer_engagement": "int",
        "conversion": "int",
        "impression_interaction": "int",
    },
    key=("conversion_id", "session_id"),
)
ATTRIBUTION = Table(
    "attribution_customer_journey",
    {"conv_id": "string", "session_id": "string", "ihc": "double"},
    key=("conv_id", "session_id"),
    optional=("ihc",),
    unit="conv_id",
)
REPORT = Table(
    "channel_reporting",
    {
        "channel_name": "string",
        "date": "string",
        "cost": "double",
        "ihc": "double",
        "ihc_revenue": "double",
    },
    key=("channel_name", "date"),
)

CSV_FILES = Table(
    "csv_files",
    {"file_id": "bigint", "target_table": "string", "file_text": "string"},
    key=("file_id",),
)
WEIGHT_FILES = Table(
    "weight_files", {"version_id": "bigint", "file_text": "string"}, key=("version_id",)
)

# A feed schema is these two metadata columns followed by the target table's columns. A delivery
# can be logged more than once; rows with the same delivery_id are then exact duplicates.
DELIVERY = {"delivery_id": "bigint", "received_at": "timestamp_ntz"}


def _feed_table(name: str, table: Table) -> Table:
    return Table(
        name, DELIVERY | table.types, key=("delivery_id",), optional=tuple(table.types)
    )


SESSION_FEED = _feed_table("session_feed", SESSIONS)
COST_FEED = _feed_table("cost_feed", COSTS)
CONVERSION_FEED = _feed_table("conversion_feed", CONVERSIONS)
FEEDS = ((SESSION_FEED, SESSIONS), (COST_FEED, COSTS), (CONVERSION_FEED, CONVERSIONS))

REQUESTS = Table(
    "journey_requests",
    {"request_id": "bigint", "sent_at": "timestamp_ntz", "request_json": "string"},
    key=("request_id",),
    optional=("request_json",),
)
REPLIES = Table(
    "scoring_replies",
    {
        "reply_id": "bigint",
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "reply_json": "string",
    },
    key=("reply_id",),
    optional=("request_id", "reply_json"),
)
