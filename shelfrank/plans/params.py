"""Run parameters the job entry points use when the caller passes none.

They describe the sample run of the bundled job entry points: the daily run for
scheduler date 2026-05-01 (recommendation date 2026-05-02), the backfill range and the
span of stored history it audits.  Real deployments pass their own values.
"""

import datetime as _dt

# Scheduler date of the daily run and the recommendation date it stamps (ds + 1 day).
DS = "2026-05-01"
RECO_DATE = "2026-05-02"

# Scoring window length in days and list length per advertiser.
WINDOW_DAYS = 7
TOP_K = 20

# Backfill range of recommendation dates.
RANGE_START = "2026-03-08"
RANGE_END = "2026-05-02"

# Span of recommendation dates covered by stored history.
HISTORY_START = "2026-04-19"
HISTORY_END = "2026-05-02"

# Reader's "today" for lookups, and lookup sizes.
AS_OF = "2026-05-02"
TOP_N = 5
HISTORY_DAYS = 7
HISTORY_ROWS = 140

# Loads written by the sample publishing runs.
APPEND_LOAD_ID = 9000000000000000001
APPEND_LOADED_AT = _dt.datetime(2026, 5, 2, 1, 50, 0, tzinfo=_dt.timezone.utc)
UPSERT_LOAD_ID = 9000000000000000002
UPSERT_LOADED_AT = _dt.datetime(2026, 5, 2, 2, 0, 0, tzinfo=_dt.timezone.utc)

# Valid span of log dates, used by validation.
LOG_SPAN_START = "2026-03-01"
LOG_SPAN_END = "2026-05-01"

# Window lengths that the back-test compares, and its first recommendation date: the first
# whose longest window lies within the logs.
BACKTEST_WINDOWS = (1, 3, 7, 14, 28)
BACKTEST_START = "2026-03-29"

# Since when every version of a list is kept when replaced ones are removed from the history.
KEPT_SINCE = _dt.datetime(2026, 4, 26, tzinfo=_dt.timezone.utc)

# A day's rows are taken for lost if so few have a smaller chance than this.
OUTAGE_CHANCE = 0.00001

# First recommendation date of the trial that decides which model serves an advertiser.
TRIAL_START = "2026-04-04"
