"""txwatch: money-transfer monitoring on Spark.

Parses and validates transfer messages, splits them into per-party legs,
computes per-user sent/received metrics over sliding windows and over all
time, scores legs against each user's usual amount, keeps running balances,
and builds the monitoring views a dashboard shows, for tables and streams.
"""

__version__ = "0.1.0"
