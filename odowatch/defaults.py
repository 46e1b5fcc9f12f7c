"""Default dates for the built-in queries. Jobs always take explicit dates."""

from datetime import date

RUN_DATE = date(2024, 1, 20)
QUIET_RUN_DATE = date(2024, 3, 1)
BACKFILL_FIRST_RUN = date(2023, 12, 26)
BACKFILL_LAST_RUN = date(2024, 1, 28)
LOAD_CUTOFFS = (date(2024, 1, 12), RUN_DATE)
EXCEPTION_RISK_CUTOFF = date(2024, 1, 15)
ODOMETER_ESTIMATE_CUTOFF = date(2024, 1, 12)
