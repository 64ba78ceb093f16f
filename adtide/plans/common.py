"""Settings shared by the jobs."""

from __future__ import annotations

import datetime as dt

# The run day the jobs are configured for; every job takes ``as_of`` to run
# for another day.  Jobs never read the clock, so reruns are reproducible.
DEFAULT_RUN_DAY = dt.date(2026, 11, 1)

# Mail labels the report mailbox files scheduled reports under.
REPORT_LABELS = ("Label_cm", "Label_dv")
