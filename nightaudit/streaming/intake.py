"""Append-only streaming jobs that ingest files, deduplicate messages and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightaudit.functions.json_rows import row_to_json
from nightaudit.operators.dedupe import deduplicate_within_batches
from nightaudit.plans.entities import BOOKINGS, Entity
from nightaudit.plans.rejects import reject_records
from nightaudit.sources.csv_files import CsvOptions, parse_batch, stream_lines
from nightaudit.streaming.job import StateSize, StreamJob, create_append_job
from nightaudit.warehouse import Warehouse, catalog


def ingest_files(
    warehouse: Warehouse,
    entity: Entity,
    landing_dir: str,
    options: CsvOptions = CsvOptions(),
) -> StreamJob:
    """Append each CSV file in ``landing_dir`` to a bronze table exactly once. A malformed file fails the stream."""
    table = warehouse.table(catalog.INGESTED[entity])

    def append_batch(lines_df: DataFrame, batch_id: int) -> None:
        table.append(parse_batch(lines_df, entity.schema, options), batch_id)

    writer = stream_lines(warehouse.spark, landing_dir).writeStream.foreachBatch(
        append_batch
    )
    return StreamJob(warehouse, catalog.INGESTED[entity], writer)


def deduplicate_feed(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Append each booking feed message exactly once, no matter how late its duplicates arrive.

    Duplicates differ only in ``received_at``. The state stores the message ID and a 256-bit digest instead of the
    full payload, so it grows by a fixed 40-byte key per message.
    """
    messages_df = deduplicate_within_batches(feed.drop("received_at"))
    hashed_df = messages_df.withColumn(
        "_digest", F.unhex(F.sha2(row_to_json(messages_df.schema), 256))
    )
    deduplicated_df = hashed_df.dropDuplicates(["message_id", "_digest"])
    return create_append_job(
        warehouse, catalog.MESSAGES, deduplicated_df, StateSize.LARGE
    )


def quarantine_feed(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Append a reject record for each delivery whose booking fails a validation rule or matches no valid hotel.

    Each micro-batch is joined as a static DataFrame, so skewed hotel keys are split in any session and newly merged
    hotels take effect immediately.
    """
    table = warehouse.table(catalog.REJECTED_MESSAGES)
    envelope_columns = ["message_id", "received_at", "booking_id", "hotel_id"]

    def append_batch(messages_df: DataFrame, batch_id: int) -> None:
        table.append(
            reject_records(
                BOOKINGS,
                messages_df,
                warehouse.hotels,
                warehouse.rules,
                *envelope_columns,
            ),
            batch_id,
        )

    return StreamJob(
        warehouse,
        catalog.REJECTED_MESSAGES,
        feed.writeStream.foreachBatch(append_batch),
    )
