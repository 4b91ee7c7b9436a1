"""Default dates for the standard reports. Each can be overridden by a query parameter."""

from datetime import date

# Date range of the monthly order reports: January 2019 to April 2022. The end is exclusive.
PERIOD_START = date(2019, 1, 1)
PERIOD_END = date(2022, 5, 1)

# Inclusive end date and lookback window of the trailing-month reports.
REPORT_DATE = date(2022, 4, 15)
REPORT_MONTHS = 3

# As-of date for customer recency: the first day after the 2023 year-end close.
RUN_DATE = date(2024, 1, 1)

# Half-year close, which separates historical from newer data in refreshes and backtests.
CUTOFF = date(2023, 7, 1)

# Store lines before this date form the baseline that later quantities are compared against.
ALERTS_FROM = date(2023, 1, 1)
