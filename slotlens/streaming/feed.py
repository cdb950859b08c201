"""The booking feed as a stream: deduplicated, cleaned and reported as rows arrive.

The raw feed is read with `readStream` from a folder of Parquet files, oldest
first. Each micro-batch is merged into a `BookingStore` through
`foreachBatch`, and the report tables are refreshed for the slot months the
batch changed. Progress is checkpointed, and the merge is idempotent, so a
restart replays at most the unfinished batch without losing or repeating a
row. Late rows, however far behind, are merged like any other: the store
keeps every group, so nothing is dropped for lateness.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotlens.operators.cleaning import small_dimensions
from slotlens.plans.booking_store import BookingStore
from slotlens.schemas import APPOINTMENTS_RAW
from slotlens.streaming.results import MonthlyKpiTable, NoShowByTimeTable
from slotlens.tables import Tables


def feed_stream(spark: SparkSession, source: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """The raw feed under `source` as a stream with its declared schema, in file order.

    A micro-batch takes all files that have arrived, up to `batch_bytes`. Each one
    runs a dozen jobs and recomputes the months it changed, so their number must
    not depend on how many files the feed happens to be delivered in.
    """
    return (spark.readStream.schema(APPOINTMENTS_RAW)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(source))


def run_booking_stream(raw_stream: DataFrame, store: BookingStore, checkpoint: str,
                       tables: Tables | None = None, monthly: MonthlyKpiTable | None = None,
                       by_time: NoShowByTimeTable | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Merge the stream into `store` and keep the given report tables current.

    With `available_now` the query processes what has arrived and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    # Dimension tables are static for the run: check once which can be broadcast.
    small = small_dimensions(tables) if tables is not None else None
    if monthly is not None and tables is None:
        raise ValueError("monthly measures need the slot and dimension tables")
    if monthly is not None and not available_now and not monthly.exists():
        monthly.refresh(store, tables, small=small)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        months = store.merge(batch, tables, small)
        reports = []
        if monthly is not None:
            # The first batch fills in all slot months, also those without bookings.
            reports.append(lambda: monthly.refresh(store, tables, months if monthly.exists() else None, small))
        if by_time is not None:
            reports.append(lambda: by_time.refresh(store, months))
        # The reports depend on the store alone, so neither waits for the other.
        with ThreadPoolExecutor(max_workers=2) as pool:
            for report in [pool.submit(refresh) for refresh in reports]:
                report.result()

    writer = (raw_stream.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"bookings_{abs(hash(store.root)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if monthly is not None and not monthly.exists():  # nothing has arrived yet
            monthly.refresh(store, tables, small=small)
    return query
