"""Network-traffic flood and surge monitoring on Spark.

Intrusion-detection alert logs become typed alert tables; alerts are counted in
tumbling event-time windows per source address, protocol and destination port;
each window is labelled a count alarm, a growth alarm or normal against the same
key's previous non-empty window; and the reports go to the console, to tables
(JDBC or files) and to dashboard feeds. The same DataFrame operators run in batch
over archived logs and in Structured Streaming over arriving ones.
"""

from floodwatch.settings import AlarmSettings, DEFAULT_SETTINGS

__all__ = ["AlarmSettings", "DEFAULT_SETTINGS"]
