"""Streams that keep clean events and derived tables current.

Each micro-batch of bronze rows is merged into stored silver and the chosen
derived tables are refreshed for what changed (``plans.maintain``). What a
batch changes is noted under its number in the stream's checkpoint folder
before any table is touched, so a batch that was stopped anywhere is completed
when the stream restarts there, and no batch counts twice. Late events are
never dropped; they simply touch older partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmarts.plans import maintain
from eventmarts.streaming.ingest import to_bronze


def maintain_stream(records: DataFrame, run_id: str, tables: maintain.Tables, checkpoint: str,
                    derived=(), available_now: bool = True, processing_time: str = None) -> StreamingQuery:
    """Start a stream that upserts silver (and ``derived`` tables) per micro-batch."""
    bronze = to_bronze(records, run_id)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        maintain.apply_batch(batch.sparkSession, tables, batch, derived, folder=f"{checkpoint}/changes/{epoch_id}")

    writer = bronze.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
