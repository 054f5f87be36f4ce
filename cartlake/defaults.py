"""Default reporting dates for the named queries, and settings shared across jobs.

Jobs take their dates as arguments. The named queries report on the trading year 2024.
"""

from datetime import date, datetime, timezone

RUN_TIME = datetime(2025, 1, 2, 2, 0, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()
FEATURE_DATE = date(2024, 12, 1)
BACKFILL_DATES = (date(2024, 3, 1), date(2024, 6, 1), date(2024, 9, 1), FEATURE_DATE)

MODEL_VERSION = "xgb_v1"
SEED = 42
