"""Configuration for the two reconciled feeds: validation rules, ordering columns and allowed lateness."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Feed:
    """Per-feed configuration for validation, deduplication and reporting.

    Attributes:
        name: Feed name used in reports and table names.
        rules: Named SQL predicates, in reporting order. A row violates a rule if its predicate is false.
        deciding_columns: Columns where a null violates no rule but still prevents the row from being valid.
        upper_case: Columns to convert to upper case after validation.
        lower_case: Columns to convert to lower case after validation.
        arrival_time: Column recording when the row reached the broker or landing folder.
        container: Column identifying the row's source partition or file.
        position: Column holding the row's offset or line number within that partition or file.
        event_time: The event time column.
        delay: Allowed lateness, measured from the latest event time.
        amount: The monetary amount column.
        status: The status column.
    """

    name: str
    rules: Mapping[str, str]
    deciding_columns: tuple[str, ...]
    upper_case: tuple[str, ...]
    lower_case: tuple[str, ...]
    arrival_time: str
    container: str
    position: str
    event_time: str
    delay: timedelta
    amount: str
    status: str

    @property
    def arrival_order(self) -> tuple[str, str, str]:
        """Sort columns that define a total order over the feed's rows, earliest arrival first."""
        return self.arrival_time, self.container, self.position


TRANSACTIONS = Feed(
    name="transactions",
    # Required fields, amount limits and the accepted statuses, channels and types of a payment.
    rules={
        "txn_id": "txn_id IS NOT NULL",
        "rrn": "rrn IS NOT NULL",
        "amount": "amount IS NOT NULL",
        "initiated_timestamp": "initiated_timestamp IS NOT NULL",
        "response_code": "status = 'PENDING' OR npci_response_code IS NOT NULL",
        "amount_range": "amount > 0 AND amount < 100000",
        "status": "upper(status) IN ('SUCCESS', 'FAILED', 'PENDING')",
        "channel": "channel IN ('APP', 'QR', 'COLLECT')",
        "txn_type": "txn_type IN ('P2P', 'P2M')",
    },
    deciding_columns=("status", "channel", "txn_type"),
    upper_case=("status",),
    lower_case=("payer_vpa", "payee_vpa"),
    arrival_time="msg_timestamp",
    container="msg_partition",
    position="msg_offset",
    event_time="initiated_timestamp",
    delay=timedelta(minutes=20),
    amount="amount",
    status="status",
)

SETTLEMENTS = Feed(
    name="settlements",
    # Required fields, amount limits and the accepted statuses of a settlement.
    rules={
        "txn_id": "txn_id IS NOT NULL",
        "rrn": "rrn IS NOT NULL",
        "settlement_amount": "settlement_amount IS NOT NULL",
        "settled_timestamp": "settled_timestamp IS NOT NULL",
        "amount_range": "settlement_amount > 0 AND settlement_amount < 100000",
        "settlement_status": "upper(settlement_status) IN ('SETTLED', 'PENDING')",
    },
    deciding_columns=("settlement_status",),
    upper_case=("settlement_status",),
    lower_case=(),
    arrival_time="landed_at",
    container="file_name",
    position="line_no",
    event_time="settled_timestamp",
    delay=timedelta(days=1),
    amount="settlement_amount",
    status="settlement_status",
)

FEEDS = (TRANSACTIONS, SETTLEMENTS)

# Timestamp wire format for both feeds: second precision, with the senders' UTC offset.
WIRE_TIME_OPTIONS = {
    "timeZone": "+05:30",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
}
