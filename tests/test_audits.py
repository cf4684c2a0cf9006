"""Test audits whose expected results cannot be expressed in SQL."""

import re
import unicodedata

from tests.support import assert_same_rows, sql_rows
from touchledger import quality


def reference_normalize_name(name: str) -> str:
    return re.sub(" +", " ", unicodedata.normalize("NFKC", name).lower()).strip(" ")


def test_unweighted_channels_suggests_match_by_normalized_name(spark, shop):
    weighted_channels = [
        name for (name,) in sql_rows(shop, "SELECT channel FROM channel_weights")
    ]
    suggestions = {
        reference_normalize_name(name): name
        for name in sorted(weighted_channels, reverse=True)
    }
    query = "SELECT channel_name, count(*), coalesce(sum(cost), 0) FROM sessions GROUP BY ALL"
    expected = [
        (name, session_count, cost, suggestions.get(reference_normalize_name(name)))
        for name, session_count, cost in sql_rows(shop, query)
        if name not in weighted_channels
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(quality.unweighted_channels(spark, shop), expected)
