"""An exactly-once streaming sink for a store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stallbook.storage.store import Transaction, Store


def store_writer(
    stream: DataFrame,
    output_dir: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch in one transaction.

    The caller sets the trigger and starts the query. The batch ID is committed atomically with the
    rows, so writes are idempotent: if the query stops between that commit and its own checkpoint,
    the replayed batch is detected and skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output_dir)
        if store.last_batch is not None and batch_id <= store.last_batch:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with _enable_adaptive_execution(batch_df.sparkSession), store.change() as txn:
            apply_batch(txn, batch_df)
            txn.last_batch = batch_id

    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .foreachBatch(write_batch)
    )


@contextmanager
def _enable_adaptive_execution(stream_session: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE, which store writes need but stateful query sessions disable."""
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = stream_session.conf.get(conf_key)
    stream_session.conf.set(conf_key, "true")
    try:
        yield
    finally:
        stream_session.conf.set(conf_key, previous_value)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
