"""Sport-event rows checked as they arrive, failures appended to a durable sink.

Each row is checked on its own, so the query keeps no state; the Parquet
file sink and the checkpoint together make the output exactly-once across
stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablecheck.operators.validation import validate
from tablecheck.plans import sport_events
from tablecheck.session import stream_path, work_dir


def start(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
          glob: str = "*.parquet", max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the stream: files under ``source_dir`` matching ``glob`` in,
    (row_id, error) failures out to ``sink_dir``."""
    reader = (spark.readStream.schema(sport_events.SCHEMA).option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    failures = validate(reader.parquet(source_dir), sport_events.suite()).failures()
    writer = (failures.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)


def streaming_sport_event_checks(spark: SparkSession, tables_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """Stream the sport-events table through the checks and return the sink's rows."""
    base = state_dir or work_dir(spark, "sport_event_stream")
    q = start(spark, stream_path(tables_dir, "sport_events"), f"{base}/failures",
              f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/failures")


# Expected-result SQL (DuckDB): the sink ends up holding exactly the one-shot failures.
STREAMING_SPORT_EVENT_CHECKS_SQL = sport_events.SPORT_EVENTS_FAILURES_SQL
