"""Test redistribution on a journey with credits 0, 1, 0.9, 0.5 and null; session 3 is the donor."""

import pytest
from pyspark.sql import Row

from touchledger.operators.groups import GroupedRows
from touchledger.operators.redistribution import (
    ANY,
    EARLIER,
    LATER,
    redistribute,
    with_rules,
)


@pytest.mark.parametrize(
    "direction, threshold, expected",
    [
        (EARLIER, 0, [0.45, 1.45, 0, 0.5, None]),
        (EARLIER, 0.1, [0, 1.9, 0, 0.5, None]),
        (ANY, 0, [0.3, 1.3, 0, 0.8, None]),
        (ANY, 0.5, [0, 1.45, 0, 0.95, None]),
        (LATER, 0.1, [0, 1, 0, 1.4, None]),
        (LATER, 0.6, [0, 1, 0.9, 0.5, None]),
        ("sideways", 0, [0, 1, 0.9, 0.5, None]),
    ],
)
def test_donor_credit_is_split_among_eligible_sessions_or_retained(
    spark, direction, threshold, expected
):
    sessions = spark.sql(
        """VALUES (1, 1, 'Ads', 0), (1, 2, 'Ads', 1), (1, 3, 'Direct', 0.9), (1, 4, 'Ads', 0.5),
                  (1, 5, 'Unknown', NULL) AS sessions (conv_id, position, channel_name, holder)"""
    )
    rule = Row(
        direction=direction,
        receive_threshold=threshold,
        redistribution_channel_labels=["Direct"],
    )
    journeys = with_rules(
        GroupedRows.ordered(sessions, ["conv_id"], ["position"]), {"holder": rule}
    )
    result = redistribute(journeys, ["holder"]).rows.orderBy("position").collect()
    assert [row.holder_after for row in result] == pytest.approx(expected)
