"""loglens: web-server access-log analytics on Spark.

Parses and validates ``;``-separated HTTP log lines in batch or as a stream,
loads them into first-write-wins log, page and visitor-IP tables, keeps four
re-keyed views of the log table, answers lookups by time, level, visitor and
page, tracks a running approximate distinct-IP count with a growth trigger
that writes a seven-section stats report, and generates seeded synthetic logs.

Everything is expressed with DataFrames so that Catalyst plans it; nothing is
collected to the driver except bounded, per-partition summaries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
