"""Customer journeys in the schema used for export and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchledger.operators.groups import before, overall
from touchledger.operators.history import History, Profile
from touchledger.schemas import JOURNEYS

_EXPORT_NAMES = {
    "conv_id": "conversion_id",
    "event_at": "timestamp",
    "channel_name": "channel_label",
}


def build_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    costs: DataFrame | None = None,
    profile: Profile = Profile.CORRECTED,
    numbered: bool = False,
    of_buyers: bool = False,
) -> DataFrame:
    """Return one row per (order, journey session), with a 1-based ``position`` if ``numbered``.

    Under ``CORRECTED``, ``conversion`` flags a journey's last session and ``costs`` is not needed.
    Under ``AS_CODED``, only sessions with a cost row are included, and ``conversion`` flags those
    with a non-null cost. See ``History`` for ``of_buyers``.
    """
    history = History.of(sessions, conversions, profile, of_buyers)
    if profile is Profile.AS_CODED:
        history = history.with_costs(costs, "inner")

    if numbered:
        journeys = history.ordered_journeys().add(earlier=before.count())
        journeys = journeys.derive(position="earlier + 1")
    else:
        journeys = history.journeys()

    if profile is Profile.AS_CODED:
        journeys = journeys.derive(conversion="int(cost IS NOT NULL)")
    else:
        sort_key = "struct(event_at, session_id)"
        journeys = journeys.add(last=overall.max(sort_key)).derive(
            conversion=f"int({sort_key} = last)"
        )

    columns = [*JOURNEYS.columns, "position"] if numbered else JOURNEYS.columns
    return journeys.rows.withColumnsRenamed(_EXPORT_NAMES).select(*columns)
