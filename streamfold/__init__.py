"""streamfold: keyed-record processing on Spark DataFrames.

The same operators run on batch tables and on Structured Streaming: decode and
validate JSON records, filter, rekey, branch and merge them, fold streams into
latest-value tables and aggregates, join two streams within a time window, look
up a table's value as of each event, and handle late data with a grace period.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
