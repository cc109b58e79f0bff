"""Run a streaming query over all currently available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from labourlake.sources.lake import Lake
from labourlake.sources.storage import ScratchSpace

# Called with a micro-batch, its batch id and scratch space that is cleaned up after the batch.
BatchHandler = Callable[[DataFrame, int, ScratchSpace], None]


def process_available_batches(
    stream_df: DataFrame,
    process_batch: BatchHandler,
    lake: Lake,
    query_name: str,
    mode: str = "append",
) -> None:
    """Call `process_batch` on each new micro-batch, checkpointing in `lake` under `query_name`."""

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(lake.spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    (
        stream_df.writeStream.foreachBatch(process_with_scratch)
        .outputMode(mode)
        .option("checkpointLocation", lake.path(f"_checkpoints/{query_name}"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
