"""tributary: event-stream analytics on Spark.

Topic archives, change feeds, typed streams and landed files are decoded,
cleaned and turned into leaderboards, windowed tables, fraud alerts, as-of
joins, lake tables, documents, time series and graphs. Every job is a plain
DataFrame function; the ones that are continuous by nature also run under
Structured Streaming.
"""

__version__ = "0.1.0"
