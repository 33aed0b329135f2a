"""Run streaming queries that write to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    root: str,
    every: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, checkpointing under ``root``.

    Returns once all available input is processed, unless ``every`` sets a trigger interval such
    as ``5 minutes`` to keep polling for more. On restart, Spark replays the unfinished batch with
    the same ID. Stored table writes are idempotent per ID, so no rows are lost or duplicated.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
