"""eventlens: event analytics on Spark DataFrames and Structured Streaming.

The library turns raw event inputs (delimited log lines, JSON topic messages,
text feeds and CSV exports) into typed rows and runs windowed counts, top-N
rankings, followed-by matching, late-data audits and word counts on them.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
