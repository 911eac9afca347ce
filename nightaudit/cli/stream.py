"""Run a streaming job over the files in a landing folder. On restart, a job resumes where it stopped.

  ingest      load CSV booking files into bronze
  dedupe      drop redelivered messages from the booking feed
  quarantine  quarantine invalid feed messages
  lateness    track feed volume and delays by hour
  bookings    clean raw bookings into silver
  revenue     clean raw bookings into silver and update live monthly revenue
  payments    join raw payments to raw bookings; takes those two folders
  occupancy   aggregate raw room inventory into weekly occupancy by city
  incidents   group run log events into incidents

All jobs except ingest read Parquet files.
"""

from __future__ import annotations

from collections.abc import Sequence

from nightaudit import schemas
from nightaudit.cli.common import create_sized_session, create_warehouse_parser
from nightaudit.plans.entities import BOOKINGS
from nightaudit.sources.file_streams import create_file_stream_reader
from nightaudit.streaming import bookings, intake, monitors
from nightaudit.streaming.job import StreamJob
from nightaudit.warehouse import Warehouse

_INGEST = "ingest"
# Maps each job name to its builder function and input stream schemas.
_PARQUET_JOBS = {
    "dedupe": (intake.deduplicate_feed, [schemas.BOOKING_FEED]),
    "quarantine": (intake.quarantine_feed, [schemas.BOOKING_FEED]),
    "lateness": (monitors.feed_lateness, [schemas.BOOKING_FEED]),
    "bookings": (bookings.clean_bookings, [schemas.BOOKINGS]),
    "revenue": (bookings.monthly_revenue, [schemas.BOOKINGS]),
    "payments": (bookings.match_payments, [schemas.PAYMENTS, schemas.BOOKINGS]),
    "occupancy": (monitors.city_occupancy, [schemas.ROOM_INVENTORY]),
    "incidents": (monitors.failure_incidents, [schemas.RUN_LOG]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = create_warehouse_parser(__doc__)
    parser.add_argument("job", choices=[_INGEST, *_PARQUET_JOBS])
    parser.add_argument(
        "folders", nargs="+", help="the folder to watch, one for each stream of the job"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; default: catch up, stop",
    )
    args = parser.parse_args(argv)
    num_streams = 1 if args.job == _INGEST else len(_PARQUET_JOBS[args.job][1])
    if len(args.folders) != num_streams:
        parser.error(f"{args.job} takes {num_streams} folder(s)")

    job = _build_stream_job(
        Warehouse(create_sized_session(args.warehouse, *args.folders), args.warehouse),
        args.job,
        args.folders,
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.drain()


def _build_stream_job(
    warehouse: Warehouse, job_name: str, input_paths: Sequence[str]
) -> StreamJob:
    if job_name == _INGEST:
        return intake.ingest_files(warehouse, BOOKINGS, *input_paths)
    build_job, stream_schemas = _PARQUET_JOBS[job_name]
    sources = zip(stream_schemas, input_paths, strict=True)
    return build_job(
        warehouse,
        *(
            create_file_stream_reader(warehouse.spark, schema).parquet(path)
            for schema, path in sources
        ),
    )


if __name__ == "__main__":
    main()
