"""Default reference times for the built-in queries. They are fixed so that results are reproducible."""

from __future__ import annotations

from datetime import date, timedelta

from tillhouse.functions.times import utc, to_utc_date
from tillhouse.operators.check_times import CheckTimes

# Date of the initial warehouse load.
FIRST_DAY = date(2026, 3, 1)

# The daily build, and the earlier full run that incremental jobs start from.
BUILD_TIME = utc(2026, 6, 3, 12)
TODAY = to_utc_date(BUILD_TIME)
FIRST_RUN = utc(2026, 5, 25)

# The build after the last file drop in the landing zone.
LANDING_BUILD_TIME = utc(2026, 6, 14, 12)

# The dashboard's as-of time and the monitoring schedule.
DASHBOARD_TIME = utc(2026, 6, 8)
CHECK_SCHEDULE = CheckTimes(
    utc(2026, 3, 1), utc(2026, 6, 10, 18), every=timedelta(hours=6)
)
