"""Explicit schemas for all inputs and stored tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
RATE = DecimalType(5, 4)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def get_column_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Return a name-to-type mapping of the given columns (all by default), for use with ``build_schema``."""
    return {name: schema[name].dataType for name in names or schema.names}


HOTELS = build_schema(hotel_id=TEXT, hotel_name=TEXT, city=TEXT, total_rooms=INT)
ROOM_TYPES = build_schema(
    room_type_id=TEXT, hotel_id=TEXT, room_type=TEXT, base_rate=MONEY
)
BOOKINGS = build_schema(
    booking_id=TEXT,
    hotel_id=TEXT,
    city=TEXT,
    room_type=TEXT,
    booking_date=DATE,
    checkin_date=DATE,
    checkout_date=DATE,
    nights=INT,
    booking_channel=TEXT,
    market_segment=TEXT,
    booking_status=TEXT,
    room_price_per_night=MONEY,
    total_amount=MONEY,
)
PAYMENTS = build_schema(
    payment_id=TEXT,
    booking_id=TEXT,
    payment_status=TEXT,
    paid_amount=MONEY,
    payment_date=DATE,
)
ROOM_INVENTORY = build_schema(
    hotel_id=TEXT, date=DATE, available_rooms=INT, occupied_rooms=INT
)

BOOKING_FEED = build_schema(
    message_id=BIGINT,
    sent_at=UTC_TIME,
    received_at=UTC_TIME,
    **get_column_types(BOOKINGS),
)
HOTEL_FEED = build_schema(
    message_id=BIGINT, received_at=UTC_TIME, **get_column_types(HOTELS)
)
LANDED_FILES = build_schema(
    file_id=BIGINT,
    delivery_id=BIGINT,
    dataset=TEXT,
    file_name=TEXT,
    arrived_at=UTC_TIME,
    content=TEXT,
)

MONTHLY_REVENUE = build_schema(
    month=DATE,
    confirmed_bookings=BIGINT,
    cancelled_bookings=BIGINT,
    total_bookings=BIGINT,
    total_revenue=MONEY_SUM,
    adr=MONEY,
)
MONTHLY_OCCUPANCY = build_schema(
    month=DATE, occupied_rooms=BIGINT, available_rooms=BIGINT, occupancy_rate=RATE
)
DASHBOARD = build_schema(
    month=DATE,
    total_bookings=BIGINT,
    confirmed_bookings=BIGINT,
    cancelled_bookings=BIGINT,
    cancellation_rate=RATE,
    total_revenue=MONEY_SUM,
    adr=MONEY,
    occupancy_rate=RATE,
    revpar=MONEY,
)

RECONCILIATION = build_schema(
    check_name=TEXT, silver_value=MONEY_SUM, gold_value=MONEY_SUM, diff=MONEY_SUM
)
MONTHLY_RECONCILIATION = build_schema(month=DATE, **get_column_types(RECONCILIATION))
REJECTED_ROWS = build_schema(
    rejected_id=BIGINT,
    run_id=TEXT,
    layer=TEXT,
    source_table=TEXT,
    target_table=TEXT,
    reason=TEXT,
    rejected_at=UTC_TIME,
    row_data=TEXT,
)
RUN_LOG = build_schema(
    run_id=TEXT,
    step=TEXT,
    dataset=TEXT,
    started_at=UTC_TIME,
    ended_at=UTC_TIME,
    status=TEXT,
    row_count=BIGINT,
    checksum=TEXT,
    message=TEXT,
)

# Columns that determine a booking's revenue contribution. An upserted booking also stores their previous values.
REVENUE_CONTRIBUTION = build_schema(
    **get_column_types(
        BOOKINGS, "hotel_id", "checkin_date", "booking_status", "total_amount"
    )
)
HOTEL_REVENUE = build_schema(hotel_id=TEXT, **get_column_types(MONTHLY_REVENUE))

MESSAGES = build_schema(
    message_id=BIGINT, sent_at=UTC_TIME, **get_column_types(BOOKINGS)
)
REJECTED_MESSAGES = build_schema(
    **get_column_types(
        BOOKING_FEED, "message_id", "received_at", "booking_id", "hotel_id"
    ),
    **get_column_types(REJECTED_ROWS, "reason", "row_data"),
)
MATCHABLE_STAYS = build_schema(
    **get_column_types(BOOKINGS, "booking_id", "hotel_id", "checkin_date")
)
PAYMENT_LINKS = build_schema(**get_column_types(PAYMENTS, "booking_id", "payment_id"))
MATCHED_PAYMENTS = build_schema(
    **get_column_types(
        PAYMENTS, "payment_id", "booking_id", "payment_status", "paid_amount"
    ),
    matched=BOOLEAN,
    **get_column_types(BOOKINGS, "hotel_id", "checkin_date"),
)
CITY_OCCUPANCY = build_schema(
    city=TEXT,
    week_start=DATE,
    occupied_rooms=BIGINT,
    available_rooms=BIGINT,
    occupancy_rate=RATE,
)
FEED_LATENESS = build_schema(
    hour_start=UTC_TIME,
    deliveries=BIGINT,
    late_deliveries=BIGINT,
    max_delay_micros=BIGINT,
)
INCIDENTS = build_schema(
    step=TEXT,
    dataset=TEXT,
    first_failed_at=UTC_TIME,
    last_failed_at=UTC_TIME,
    failures=BIGINT,
)
