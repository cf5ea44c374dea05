"""A small, randomly generated export full of edge cases that are rare in real data.

It covers nulls in every nullable column, duplicate rows and keys, ties, timestamps exactly on lookback
boundaries and around DST transitions, out-of-range values, and skew (one user has a third of the data).
"""

import random
from datetime import datetime, timedelta

from tests.support import NOW

_BOUNDARY_TIMES = [
    NOW - timedelta(days=days)
    for days in (0, 5, 7, 14, 20, 21, 28, 30, 60, 90, 97, 118)
]
_DST_TRANSITIONS = [
    datetime(2023, 10, 29, 0, 30),
    datetime(2023, 10, 29, 1, 30),
    datetime(2024, 3, 10, 2, 30),
]
_CAMPAIGN_KINDS = ("newsletter", " Newsletter ", "WELCOME", "promo", "")
_TICK = timedelta(microseconds=1)
