"""Generate a small synthetic recording with ties, boundary values, nulls, duplicates and malformed text.

Values are sampled from short lists of boundary cases, so that rare edge cases
frequently occur in combination.
"""

import json
import math
import random
from datetime import timedelta

from settlewatch import schemas
from tests.helpers import HEADER, at, line, payload

MICROSECOND = timedelta(microseconds=1)
_BASE_TIMESTAMPS = [
    at(f"2024-01-{day}")
    for day in (
        "09 12:00",
        "10 12:00",
        "19 12:00",
        "20 12:00",
        "23 12:00",
        "27 12:00",
        "28 00:00",
    )
    + ("29 00:00", "29 12:00", "30 00:00", "30 12:00", "31 12:00")
]
_TIME_OFFSETS = [timedelta(0)] * 4 + [
    sign * delta
    for sign in (1, -1)
    for delta in (
        MICROSECOND,
        timedelta(minutes=2),
        timedelta(minutes=20),
        timedelta(minutes=40),
    )
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    "ping",
    '{"txn_id": "T1", "rrn"',
    '{"txn_id": "T1"} x',
]
_MALFORMED_LINES = [
    "",
    "   ",
    HEADER,
    "T1,R1",
    ",,,,,",
    '"",""',
    "T2,R2,5,SETTLED,2024-01-10,2024-01-10,",
]
_MALFORMED_DETAILS = [
    None,
    "",
    '{"flow_progress": {"status": "RUN',
    '{"flow_progress": {"metrics": 3}}',
    "[1]",
]
_ROW_COUNTS = [0, 3, 40, 40, 500, -2, "17", "n/a", None, 1.5, 2**31 - 1, 2**31]
_FLOWS = [
    *(
        "transactions_bronze",
        "settlements_bronze",
        "transactions_parsed",
        "transactions_quarantine",
    ),
    *(
        "transactions_silver",
        "settlements_silver",
        "settlements_quarantine",
        "reconciled",
        "Reconciled",
        None,
    ),
]


class EdgeCaseGenerator:
    """Seeded generator for the tables of an edge-case recording."""

    def __init__(self, seed: int, payments: int = 700):
        self.random = random.Random(seed)
        self.ids = [f"T{i}" for i in range(payments)] + ["", "t1", "T1 ", "Tñ", "T,1"]
        self.began = {txn_id: self.moment() for txn_id in self.ids}
        self.run_ids = [f"run-{i}" for i in range(14)] + ["Run-1", "é"]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "payment_messages": self.payment_messages(),
            "settlement_lines": self.settlement_lines(),
            "job_runs": [
                {"run_id": run_id, "run_date": self.moment()}
                for run_id in self.run_ids[2:]
            ],
            "run_events": [self.event(event_id) for event_id in range(400)],
            "batch_progress": self.batch_progress(),
            "run_history": [self.past_run(run_index) for run_index in range(130)],
            "metric_updates": [
                self.update(update_seq)
                for update_seq in self.random.sample(range(1000), 500)
            ],
        }

    def pick(self, *common_values, rarely=(), chance=0.06):
        return self.random.choice(
            rarely if rarely and self.random.random() < chance else common_values
        )

    def moment(self):
        return self.pick(*_BASE_TIMESTAMPS) + self.pick(*_TIME_OFFSETS)

    def txn_id(self) -> str:
        return self.pick(*self.ids, rarely=["T7"], chance=0.3)

    def rrn(self, txn_id: str) -> str:
        colliding_rrns = [f"R-{self.pick(*self.ids[:200])}"] * 6 + ["T3", " ", "R-hot"]
        return self.pick(
            f"R-{txn_id}".replace(",", ""), rarely=colliding_rrns, chance=0.25
        )

    def time_text(self, timestamp) -> str:
        ist_text = (
            (timestamp + timedelta(minutes=330)).isoformat().replace("+00:00", "+05:30")
        )
        naive = timestamp.replace(tzinfo=None)
        return self.pick(
            ist_text,
            f"{naive.isoformat()}Z",
            f" {naive} ",
            rarely=[str(naive.date()), "2024-01", "soon"],
        )

    def payment_messages(self) -> list[dict]:
        records = []
        next_offset = {0: 0, 1: 65_000, 10: 3_000_000_000}
        for _ in range(2 * len(self.ids)):
            txn_id = self.txn_id()
            partition = self.pick(0, 0, 1, 10)
            initiated_at = self.pick(
                self.began[txn_id], rarely=[self.moment()], chance=0.3
            )
            arrived_at = initiated_at + self.pick(
                *_TIME_OFFSETS, rarely=[timedelta(days=2), timedelta(days=11)]
            )
            text = self.pick(
                self.payment(txn_id, initiated_at), rarely=_MALFORMED_PAYLOADS
            )
            next_offset[partition] += self.pick(1, rarely=[2, 500, 200_000])
            records.append(
                {
                    "msg_key": self.pick(txn_id.encode(), rarely=[None, b""]),
                    "msg_value": None if text is None else text.encode(),
                    "topic": "payments",
                    "msg_partition": partition,
                    "msg_offset": next_offset[partition],
                    "msg_timestamp": arrived_at,
                    "timestamp_type": 1,
                    "fetched_at": self.moment(),
                }
            )
        return records

    def payment(self, txn_id: str, initiated_at) -> str:
        text = payload(
            self.pick(txn_id, rarely=[None], chance=0.02),
            rrn=self.pick(self.rrn(txn_id), rarely=[None, "", 12345]),
            payer_vpa=self.pick(
                "ana@one", "ANA@one", "Ñu@two", rarely=[None, "", "ana@one "]
            ),
            payee_vpa=self.pick(
                "Shop@two", f"p{self.random.randrange(25)}@one", rarely=[None, ""]
            ),
            payer_bank=self.pick("ONE", "ONE", "TWO", rarely=[None, "one"]),
            payee_bank=self.pick("ONE", "TWO", rarely=[None, ""]),
            amount=self.pick(
                10,
                10.0,
                " 25.505 ",
                99999.99,
                rarely=[None, 0, 0.004, -1, 99999.995, "1e2", "1,5"],
            ),
            txn_type=self.pick("P2P", "P2M", rarely=[None, "p2p", "B2B"]),
            channel=self.pick("APP", "QR", "COLLECT", rarely=[None, "app", " QR", ""]),
            status=self.pick(
                "SUCCESS",
                "PENDING",
                "PENDING",
                "FAILED",
                "success",
                rarely=[None, "pending ", "LOST"],
            ),
            npci_response_code=self.pick("00", "", rarely=[None], chance=0.15),
            initiated_timestamp=self.time_text(initiated_at),
        )
        suffixes = [
            ', "status": "FAILED"}',
            ', "rrn": null}',
            ', "d": {"rrn": 1}}',
            ', "\\u0041mount": 1, "": null}',
        ]
        return text[:-1] + self.pick("}", rarely=suffixes)

    def settlement_lines(self) -> list[dict]:
        records, bodies = [], [[]]
        for i in range(45):
            body = self.pick(
                [self.settlement() for _ in range(self.pick(3, 30, 50))],
                rarely=bodies,
                chance=0.25,
            )
            bodies += [body, ["", *body], body[::-1]]
            name = (
                self.pick("s", "S", "_", "ü ")
                + str(i)
                + self.pick(".csv", rarely=[".CSV", ".gz"], chance=0.15)
            )
            landed_at, fetched_at = self.moment(), self.pick(
                self.moment(), rarely=[None]
            )
            records += [
                {
                    "file_name": name,
                    "line_no": line_no,
                    "line_text": text,
                    "landed_at": self.pick(
                        landed_at, rarely=[self.moment()], chance=0.02
                    ),
                    "fetched_at": fetched_at,
                }
                for line_no, text in enumerate(
                    [self.pick(HEADER, rarely=["id", ""]), *body],
                    self.pick(1, rarely=[2]),
                )
            ]
        return records

    def settlement(self) -> str:
        txn_id = self.txn_id()
        day = timedelta(days=1)
        settled_at = self.began[txn_id] + self.pick(
            timedelta(0), day, day + MICROSECOND, -MICROSECOND, day / 3
        )
        text = line(
            (
                f'"{txn_id}"'
                if "," in txn_id
                else self.pick(txn_id, rarely=[f'"{txn_id}"', f"{txn_id}x"], chance=0.2)
            ),
            rrn=self.pick(self.rrn(txn_id), rarely=["", '"R ""q"", 1"']),
            amount=self.pick(
                "10",
                "10.00",
                " 25.51",
                rarely=["", "0", "100000", "#ERR", '"1,000"', "1e9", " "],
            ),
            status=self.pick(
                "SETTLED", "PENDING", "settled", rarely=["", "SETTLED ", "RETURNED"]
            ),
            date=self.pick(
                str(settled_at.date()),
                str(settled_at.date() + day),
                rarely=["", "tbd", "2024-02-30"],
            ),
            time=self.time_text(settled_at),
        )
        return self.pick(text, rarely=[*_MALFORMED_LINES, text + ',"a, ""b"""'])

    def event(self, event_id: int) -> dict:
        origin = {
            "update_id": self.pick(*self.run_ids[:-1], "past-3", rarely=[None]),
            "flow_name": self.pick(*_FLOWS),
        }
        details = json.dumps(
            {"flow_progress": {"metrics": {"num_output_rows": self.pick(*_ROW_COUNTS)}}}
        )
        return {
            "event_id": event_id,
            "event_type": self.pick(
                "flow_progress", rarely=["create_update"] * 3 + ["other"], chance=0.1
            ),
            "event_time": self.moment(),
            "origin": self.pick(origin, rarely=[None]),
            "details": self.pick(
                details,
                rarely=[*_MALFORMED_DETAILS, details[:-1], details + "}"],
                chance=0.2,
            ),
        }

    def batch_progress(self) -> list[dict]:
        def make_source():
            return self.pick(
                {"description": "in", "num_input_rows": self.pick(0, 7, None)},
                rarely=[None],
            )

        reports = [
            {
                "run_id": self.pick(*self.run_ids),
                "query_name": self.pick(*_FLOWS[-4:-1]),
                "batch_id": batch_id,
                "batch_time": self.moment(),
                "sources": self.pick(
                    [make_source()], [make_source(), make_source()], [], None
                ),
                "num_output_rows": self.pick(0, 5, -1, None),
            }
            for batch_id in range(80)
        ]
        return reports + self.random.choices(reports, k=30)

    def past_run(self, run_index: int) -> dict:
        run = {
            "run_id": f"past-{run_index}",
            "run_date": self.pick(self.moment(), rarely=[None]),
        }
        if run["run_date"]:
            run["run_date"] -= timedelta(days=self.pick(29, 60, 200))
        for field in schemas.METRICS:
            if field.dataType == schemas.LONG:
                run[field.name] = self.pick(
                    9, 10, 11, 12, rarely=[None, 0, -1, 40], chance=0.15
                )
            else:
                run[field.name] = self.pick(
                    self.random.random(), rarely=[None, math.nan, math.inf, 9.0]
                )
        return run | {
            "gold_duration": self.pick(0.1, rarely=[None]),
            "orphan_record_count": 0,
        }

    def update(self, update_seq: int) -> dict:
        invalid_values = [None, math.nan, -math.inf, 2.0**63]
        return {
            "update_seq": update_seq,
            "run_id": self.pick(*self.run_ids, "past-1", "past-2", "PAST-1"),
            "run_date": self.pick(self.moment(), None),
            "metric": self.pick(
                *schemas.METRICS.names, rarely=["GOLD_COUNT", "run_date", ""]
            ),
            "metric_value": self.pick(
                9.9, 10.0, -3.7, 0.0, 40.0, rarely=invalid_values, chance=0.2
            ),
        }
