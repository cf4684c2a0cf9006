"""Test analytics jobs against hand-computed results for a small dataset.

Ann's sessions score 1 (Search), 3 (Mail) and 6 (Search). Her order of 100 comes the day after the
first two sessions, and her order of 50 comes two days later, after all three. Bob's order of 80
comes a day after a single session on the unweighted Radio channel.
"""

import datetime as dt

import pytest

from tests.support import assert_same_rows, write_tables
from tests.test_batch import SHOP
from touchledger import analytics

MONDAY = dt.date(2024, 4, 29)
FULL_JOURNEY_ATTRIBUTION = [
    ("Search", 2, 0.95, 60.0),
    ("Mail", 2, 1.05, 90.0),
    ("Radio", 1, 1.0, 80.0),
]
# Orders and revenue attributed to Search by each model. Mail gets the remaining credit for Ann's
# orders, and Radio gets full credit for Bob's.
SEARCH_BY_MODEL = {
    "first_touch": (2.0, 150.0),
    "last_touch": (1.0, 50.0),
    "linear": (1 / 2 + 2 / 3, 50 + 100 / 3),
    "position_based": (1.3, 90.0),
    "ihc": (0.95, 60.0),
}
EXPECTED = {
    "lookback_sensitivity": [
        (1, "Mail", 1, 1.0, 100.0),
        (1, "Radio", 1, 1.0, 80.0),
        *[(days, *row) for days in (7, 14, 30, 60) for row in FULL_JOURNEY_ATTRIBUTION],
    ],
    "attribution_model_comparison": [
        (model, *row)
        for model, (orders, revenue) in SEARCH_BY_MODEL.items()
        for row in [
            ("Search", orders, revenue),
            ("Mail", 2 - orders, 150 - revenue),
            ("Radio", 1.0, 80.0),
        ]
    ],
    "conversion_lag_curve": [
        ("Search", 1, 0.25, 25.0, 0.25 / 0.95),
        ("Search", 2, 0.6, 30.0, 0.85 / 0.95),
        ("Search", 3, 0.1, 5.0, 1.0),
        ("Mail", 1, 0.75, 75.0, 0.75 / 1.05),
        ("Mail", 3, 0.3, 15.0, 1.0),
        ("Radio", 1, 1.0, 80.0, 1.0),
    ],
    "assisted_conversions": [
        ("Search", 1, 1, 0, 50, 100, 1.0),
        ("Mail", 1, 1, 0, 100, 50, 1.0),
        ("Radio", 1, 0, 1, 80, 0, 0.0),
    ],
    "acquisition_cohort_payback": [
        ("Search", MONDAY, 0, 1, 6, 150, True),
        ("Radio", MONDAY, 0, 1, 0, 80, True),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_hand_computed_results(spark, tmp_path, name):
    result_df = getattr(analytics, name)(spark, write_tables(tmp_path, **SHOP))
    assert_same_rows(result_df, EXPECTED[name])
