"""Runnable jobs and reports over a folder of tables.

Each function here takes a session and the folder holding the feed and the
serving tables (``<dir>/<table>.parquet``), reads what it needs and returns
a lazy DataFrame. Jobs that write (refreshes, compaction, repairs) write
into a fresh folder under the session's shared root and return what they
read back, so a caller sees the stored result.
"""

import datetime as dt

# The last day of the feed's span: the default "today" of every report.
DEFAULT_AS_OF = dt.date(2021, 12, 31)

# The country the trend panels show by default.
DEFAULT_COUNTRY = "Valdoria"
