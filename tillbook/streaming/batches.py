"""Shared helpers for the streaming jobs.

Documents may arrive years late and none may be dropped, so no job uses a watermark. On restart,
Spark replays the unfinished micro-batch. Every write is therefore either idempotent by key or
guarded by the batch id, and the deduplication state table is written last.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_available_now(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch of data new since the last run, then stop."""
    (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
