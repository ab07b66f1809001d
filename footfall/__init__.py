"""footfall: daily active device analytics over raw app-log topics, on Spark.

The library reads a log topic landed as rows of ``(topic, partition, offset,
append_time, key, value)``, validates and parses each JSON document, finds the
page views that start a session, keeps each device's first visit of each day,
counts daily and hourly active devices, and loads incrementally against an
offset ledger and stored per-day visitor sets.  Every step is a
``DataFrame -> DataFrame`` function, shared by batch jobs and Structured
Streaming jobs.
"""

DEFAULT_TOPIC = "ODS_BASE_LOG"
DEFAULT_GROUP = "dau_group"
