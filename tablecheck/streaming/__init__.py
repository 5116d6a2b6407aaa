"""Continuous and incremental checking.

Streams are read from folders of Parquet files with a declared schema.
Stateless checks append failures to Spark's exactly-once file sink.
Stateful ones keep their state in the streaming state store and write each
micro-batch's changed rows to an append-only change log; the current result
is the change log folded per key with an idempotent function (smallest row
id, largest running count), so a replayed micro-batch or a re-run batch
changes nothing.
"""
