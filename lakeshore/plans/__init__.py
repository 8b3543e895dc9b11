"""Named queries and jobs over a lake folder.

Every function here takes ``(spark, root)``: a session and a folder holding the lake's tables
as ``{root}/{name}.parquet``. It reads what it needs, composes the operators and returns a
DataFrame. Jobs that publish data write under a fresh folder of the session's shared
checkpoint root.
"""

import datetime as dt

#: The check time the scheduled jobs use unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1)
