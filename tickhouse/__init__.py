"""tickhouse: a Spark-native pipeline for streaming price ticks.

Vendor feed messages are stamped and encoded as text lines on a topic, the
lines are parsed into typed ticks, ticks land in a keyed table where the last
write of a key wins, and the table answers quote requests: each symbol's
first and latest price over a trailing window, its percent change, direction
and staleness. Every step is a DataFrame transformation, a Spark SQL job or a
Structured Streaming query.
"""

__version__ = "0.1.0"
