"""Reference SQL (DuckDB dialect) for the stream jobs over the alert archive.

With every alert available at once and a zero watermark delay, a stream emits
exactly the batch windows that end by the latest event time; the others are
still held open when the input stops, and a bounded replay closes them all.
"""

from __future__ import annotations

from floodwatch.plans.analyses_sql import ALARM_MESSAGES, CLASSIFY_ALARM, classified_cte
from floodwatch.plans.stored_sql import RESUME_MONITOR

LAST_EVENT = "(SELECT make_timestamp(epoch_us(max(ts))) FROM alerts)"

STREAM_BOUNDED_REPLAY = CLASSIFY_ALARM

STREAM_PREVIOUS_COUNT = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, window_end, count, prev_count, alarm_type FROM classified
WHERE window_end <= {LAST_EVENT}"""

STREAM_TUMBLING_COUNTS = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, window_end, count FROM classified WHERE window_end <= {LAST_EVENT}"""

STREAM_WATERMARK = f"""WITH {classified_cte()}
SELECT dimension, key, window_start, count FROM classified WHERE window_end > {LAST_EVENT}"""

STREAM_ALARM_MESSAGES = f"""SELECT * FROM ({ALARM_MESSAGES})
WHERE window_start + INTERVAL 10 SECOND <= {LAST_EVENT}"""

STREAM_RESUME_MONITOR = f"""SELECT * FROM ({RESUME_MONITOR}) WHERE window_end <= {LAST_EVENT}"""
