"""Parameters for the predefined queries. Call the operators or jobs directly to use other values."""

from datetime import datetime, timedelta

from mailclock.settings import Tenant

# Timestamp of the export snapshot, used as the current time.
NOW = datetime(2024, 1, 31)
WEEK = timedelta(days=7)

# Evaluations select send times as of this cutoff and test them on the following four weeks.
HOLD_OUT_START = NOW - 4 * WEEK

LIST_ID = 1
USER_TABLE = "demo_users"
MAILING_COUNTRY = 22
REPORT_COUNTRY = 156
PROFILE_USER = 1560

TENANT = Tenant(LIST_ID, (MAILING_COUNTRY,))
