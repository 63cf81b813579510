"""Explicit schemas for the inputs and the bronze, silver and gold tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def struct_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


# Payments

PAYLOAD = struct_of(
    txn_id=STRING,
    rrn=STRING,
    payer_vpa=STRING,
    payee_vpa=STRING,
    payer_bank=STRING,
    payee_bank=STRING,
    amount=MONEY,
    txn_type=STRING,
    channel=STRING,
    status=STRING,
    npci_response_code=STRING,
    initiated_timestamp=TIMESTAMP,
)
BROKER_POSITION = struct_of(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)
MESSAGES = struct_of(
    struct_of(msg_key=BINARY, msg_value=BINARY), BROKER_POSITION, fetched_at=TIMESTAMP
)
TRANSACTIONS_BRONZE = struct_of(
    struct_of(msg_key=STRING, msg_value=STRING),
    BROKER_POSITION,
    ingested_time=TIMESTAMP,
)
TRANSACTIONS_PARSED = struct_of(
    PAYLOAD,
    struct_of(msg_key=STRING),
    BROKER_POSITION,
    ingested_time=TIMESTAMP,
    late_flag=INT,
    txn_date=STRING,
    txn_hour=STRING,
)
TRANSACTIONS_QUARANTINE = struct_of(TRANSACTIONS_PARSED, failed_rules=STRING)
TRANSACTIONS_SILVER = struct_of(
    TRANSACTIONS_PARSED, silver_processed_timestamp=TIMESTAMP
)
FIRST_PAYMENTS = struct_of(
    txn_id=STRING,
    payee_bank=STRING,
    amount=MONEY,
    channel=STRING,
    status=STRING,
    initiated_timestamp=TIMESTAMP,
    late_flag=INT,
    txn_date=STRING,
    txn_hour=STRING,
)

# Settlements

SETTLEMENT = struct_of(
    txn_id=STRING,
    rrn=STRING,
    settlement_amount=MONEY,
    settlement_status=STRING,
    settlement_date=DATE,
    settled_timestamp=TIMESTAMP,
)
SETTLEMENT_LINES = struct_of(
    file_name=STRING,
    line_no=LONG,
    line_text=STRING,
    landed_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
)
SETTLEMENT_FILES = struct_of(
    file_name=STRING, size=LONG, landed_at=TIMESTAMP, path=STRING
)
FILE_POSITION = struct_of(
    file_name=STRING, line_no=LONG, landed_at=TIMESTAMP, ingested_time=TIMESTAMP
)
SETTLEMENTS_BRONZE = struct_of(
    SETTLEMENT, struct_of(rescued_columns=STRING, rescued_data=STRING), FILE_POSITION
)
SETTLEMENTS_SILVER = struct_of(SETTLEMENT, FILE_POSITION)
SETTLEMENTS_QUARANTINE = struct_of(SETTLEMENTS_SILVER, failed_rules=STRING)

# Both feeds

UNDECIDED = struct_of(
    source=STRING,
    container=STRING,
    position=LONG,
    txn_id=STRING,
    amount=MONEY,
    null_columns=STRING,
)
ADMISSIONS = struct_of(
    batch_id=LONG,
    watermark=TIMESTAMP,
    newest_event_time=TIMESTAMP,
    read_rows=LONG,
    valid_rows=LONG,
    late_rows=LONG,
)

# Reconciliation

PAYMENT_SIDE = struct_of(
    struct_of(payment_txn_id=STRING), drop_fields(TRANSACTIONS_PARSED, "txn_id")
)
SETTLEMENT_SIDE = struct_of(
    struct_of(settlement_txn_id=STRING, settlement_rrn=STRING),
    drop_fields(SETTLEMENT, "txn_id", "rrn"),
)
MATCHED = struct_of(struct_of(txn_id=STRING), PAYMENT_SIDE, SETTLEMENT_SIDE)
RECONCILED = struct_of(MATCHED, reconciliation=STRING, flag=INT)

# Monitoring

JOB_RUNS = struct_of(run_id=STRING, run_date=TIMESTAMP)
RUN_EVENTS = struct_of(
    event_id=LONG,
    event_type=STRING,
    event_time=TIMESTAMP,
    origin=struct_of(update_id=STRING, flow_name=STRING),
    details=STRING,
)
BATCH_PROGRESS = struct_of(
    run_id=STRING,
    query_name=STRING,
    batch_id=LONG,
    batch_time=TIMESTAMP,
    sources=ArrayType(struct_of(description=STRING, num_input_rows=LONG)),
    num_output_rows=LONG,
)
METRICS = struct_of(
    txn_bronze_count=LONG,
    settlement_bronze_count=LONG,
    settlement_rescued_count=LONG,
    txn_silver_count=LONG,
    txn_silver_reject_count=LONG,
    settlement_silver_count=LONG,
    settlement_silver_rejected_count=LONG,
    txn_rejection_rate=DOUBLE,
    settlement_rejection_rate=DOUBLE,
    gold_count=LONG,
    gold_discrep_unsettled_success_count=LONG,
    gold_discrep_stale_pending_count=LONG,
    orphan_record_count=LONG,
    discrepancy_rate=DOUBLE,
    bronze_duration=DOUBLE,
    silver_duration=DOUBLE,
    gold_duration=DOUBLE,
    total_duration=DOUBLE,
)
RUN_METRICS = struct_of(JOB_RUNS, METRICS)
METRIC_UPDATES = struct_of(
    update_seq=LONG,
    run_id=STRING,
    run_date=TIMESTAMP,
    metric=STRING,
    metric_value=DOUBLE,
)
