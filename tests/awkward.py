"""A small synthetic shop dataset covering the edge cases that the schemas allow.

Timestamps have low cardinality to produce many ties, one user accounts for a third of both sessions
and orders, and strings include values that commonly break CSV, JSON and file path handling.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
from pathlib import Path

from tests.support import write_tables
from touchledger.schemas import FLAGS, INPUTS, PHASES

# Hot key threshold low enough for this dataset to trigger the skew handling meant for large tables.
HOT_KEY_ROWS = 15

CHANNELS = [
    "Search",
    "Mail",
    "Direct",
    "Vidéo",
    'Screens 55"',
    "Deals, more",
    "Search > Mail",
]
DIRTY_CHANNELS = [
    "",
    " search  ",
    "Vidéo",
    "NA",
    "null",
    "all",
    "start",
    "back\\slash\\",
    "two\r\nlines",
    "口コミ",
    "\U0001f4e3",
    "\uff2dail",
]
WEIGHTS = [
    ("Search", 1.25, 1, 0.5),
    ("Mail", 0.3333, 0.9, 0.1),
    ("Direct", 0.74, 1.12, 0.65),
    ("Vidéo", 0, 0, 0),
    ("Deals, more", -1.25, 2, 0.0999),
    ("", 1, 1, 1),
    ("Unused", 3, 3, 3),
]
RULES = [
    ("initializer", "earlier_sessions_only", 0, ["Direct", "Mail"]),
    ("holder", "any_session", 0.95, ["Direct", "NA"]),
    ("closer", "later_sessions_only", 0.1, ["Search"]),
]

# 02:30 on 2024-03-10 falls in the DST gap in America/New_York, the tests' session time zone.
_DATES = [
    "2023-12-31",
    "2024-01-10",
    "2024-02-09",
    "2024-02-29",
    "2024-03-03",
    "2024-03-10",
]
_TIMES = [
    "00:00:00",
    "01:59:59",
    "02:00:01",
    "02:30:00",
    "03:00:00",
    "12:00:00",
    "23:59:59",
]
_BAD_DATES = [
    "",
    "2023-02-29",
    "2024-3-01",
    "0000-01-01",
    "2024-03-01 ",
    "2024-03-01\n",
    "1.3.24",
]
_BAD_TIMES = ["", "24:00:00", "12:00:60", "1:00:00", "12:00", "12:00:00.5", "12:00:00Z"]
_USERS = ["007", "7", "U1", "", *[f"u{number}" for number in range(30)]]


class _ShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, alternatives: list, probability: float = 0.06):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def user(self) -> str:
        return self.mostly(self.pick(_USERS), ["anonymous"], 1 / 3)

    def date_and_time(self) -> tuple[str, str]:
        date = self.mostly(
            self.pick(_DATES), [f"2024-03-{day:02}" for day in range(1, 18)], 0.5
        )
        return self.mostly(date, _BAD_DATES), self.mostly(self.pick(_TIMES), _BAD_TIMES)

    def channel(self) -> str:
        return self.mostly(self.pick(CHANNELS), DIRTY_CHANNELS, 0.2)

    def flags(self) -> list[int]:
        return [self.pick([0, 0, 0, 1, 1, 3]) for _ in FLAGS]

    def session(self, number: int) -> tuple:
        return (
            f"{number:04}",
            self.user(),
            *self.date_and_time(),
            self.channel(),
            *self.flags(),
        )

    def cost(self, number: int) -> tuple:
        return f"{number:04}", self.pick([None, 0, 0.1, 0.2, -0.3, 1.2345, 2, 40])

    def order(self, number: int) -> tuple:
        user = self.mostly(self.user(), ["stranger"])
        return (
            f"c{number}",
            user,
            *self.date_and_time(),
            self.pick([0, -7, 19.99, 100, 250.5]),
        )

    def arrival(self) -> dt.datetime:
        start = dt.datetime(2024, 3, 10, 2, 30)
        return start + dt.timedelta(
            seconds=self.pick([-0.5, 0, 0, 900, 3_600, 86_400, 86_400.5])
        )

    def feed(self, make_row, ids: range, count: int) -> list[tuple]:
        """Generate feed rows with multiple versions per ID, some nulls and exact duplicates."""
        rows = []
        for delivery_id in self.random.sample(range(10_000), count):
            values = [
                self.mostly(value, [None], 0.02) for value in make_row(self.pick(ids))
            ]
            rows.append((delivery_id, self.arrival(), *values))
        return rows + self.random.sample(rows, count // 8)

    def record(self, request_id: int) -> dict:
        record = {
            "conversion_id": f"0{request_id // 2 + self.pick([0, 1])}",
            "session_id": self.pick("abcdefghijkl"),
            "timestamp": " ".join(self.date_and_time()),
            "channel_label": self.channel(),
            **dict(zip(FLAGS, self.flags())),
            "conversion": 0,
            "device": {"kind": "phone"},
        }
        return self.spoiled(record)

    def spoiled(self, fields: dict) -> dict:
        """Randomly drop fields or replace their values with ones of the wrong type."""
        invalid_values = [None, 7, "1", 1.5, True, [], {}, 2**40]
        corrupted = {
            name: self.mostly(value, invalid_values, 0.03)
            for name, value in fields.items()
        }
        return {
            name: value
            for name, value in corrupted.items()
            if self.random.random() > 0.01
        }

    def document(self, fields: dict) -> str | None:
        """Serialize to JSON that is sometimes truncated, has trailing text, or is not an object."""
        text = json.dumps(fields, ensure_ascii=self.pick([True, False]))
        malformed = [
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            f"[{text}]",
            "<html>",
        ]
        return self.mostly(self.pick([text, f" {text}\n"]), malformed, 0.15)

    def exchange(self) -> tuple[list[tuple], list[tuple]]:
        requests, replies = [], []
        directions = [rule[1] for rule in RULES]
        for request_id in range(60):
            records = [self.record(request_id) for _ in range(self.pick([0, 3, 8, 30]))]
            rules = {
                phase: self.spoiled(
                    {
                        "direction": self.mostly(self.pick(directions), ["sideways"]),
                        "receive_threshold": self.pick([0, 0.1, 1]),
                        "redistribution_channel_labels": self.random.sample(
                            [*CHANNELS, None], 3
                        ),
                    }
                )
                for phase in PHASES
            }
            journeys = [self.mostly(record, [None, "text"], 0.02) for record in records]
            body = self.spoiled(
                {"customer_journeys": journeys, "redistribution_parameter": rules}
            )
            requests.append((request_id, self.arrival(), self.document(body)))
            for _ in range(self.pick([0, 1, 1, 2])):
                reply_request_id = self.mostly(request_id, [None])
                replies.append(
                    (
                        len(replies),
                        reply_request_id,
                        self.arrival(),
                        self.reply(records),
                    )
                )
        return requests, replies + self.random.sample(replies, 8)

    def reply(self, records: list[dict]) -> str | None:
        scored, failed = [], []
        for record in records:
            ids = {name: record.get(name) for name in ("conversion_id", "session_id")}
            item = self.spoiled(ids | {"ihc": self.pick([0, 1, self.random.random()])})
            self.mostly(scored, [failed, []], 0.4).append(
                item | {"reason": 'said "busy"'}
            )
        status = self.pick([200, 200, 206, 300, 500])
        body = {"statusCode": status, "value": scored, "partialFailureErrors": failed}
        return self.document(self.spoiled(body))

    def csv_file(self, file_id: int) -> tuple:
        """Generate a CSV file whose header, lines and fields are each randomly corrupted."""
        table, make_row = self.pick(
            list(zip(INPUTS, (self.session, self.cost, self.order)))
        )
        quoting = self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = self.pick(["\n", "\r\n"])

        def format_line(fields) -> str:
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            return buffer.getvalue().replace("\r\n", " ")

        edge_case_fields = [
            "",
            "n/a",
            " 1",
            "+1",
            "1.00005",
            "1e2",
            "2147483648",
            "1e15",
            "NaN",
            ".",
        ]
        lines = [
            self.mostly(
                format_line(table.columns),
                ["", format_line(["id", *table.columns[1:]])],
                0.15,
            )
        ]
        for _ in range(self.pick([0, 10, 25])):
            fields = make_row(self.mostly(self.pick(range(60)), [0], 1 / 3))
            text = format_line(
                [self.mostly(field, edge_case_fields) for field in fields]
            )
            malformed = ["", f"{text},", f'{text},"open', format_line(fields[1:])]
            lines.append(self.mostly(text, malformed, 0.15))
        text = (
            self.pick(["", "\ufeff"])
            + line_ending.join(lines)
            + self.pick(["", line_ending])
        )
        return file_id, self.mostly(table.name, ["elsewhere"]), text


_HEADER = "channel,initializer weight,holder weight,closer weight"
WEIGHT_FILES = [
    (
        1,
        '\ufeff"channel","initializer weight","holder weight","closer weight"\n"Mail","1","2","0"',
    ),
    (
        2,
        f'{_HEADER}\r\n"Screens 55""",0.00005,1e1,.5\r\n\r\n"Deals, more",-1,1,1\r\nchannel,1,1,1',
    ),
    (3, _HEADER),
    (4, f"{_HEADER}\nMail,1,1,1\nSearch,1,1,1\nMail,1,1,1"),
    (5, f"{_HEADER}\nMail,1,1,1\nSearch,1,1"),
    (6, f"{_HEADER}\nMail,1,,1"),
    (7, f"{_HEADER}\nMail,1,99999.99995,1"),
    (8, f"{_HEADER}\n,1,1,1"),
    (9, f'{_HEADER}\n"Mail,1,1,1'),
    (10, "channel,holder weight,initializer weight,closer weight\nMail,1,1,1"),
    (11, ""),
]


def write_edge_case_shop(output_dir: Path, seed: int = 1) -> str:
    generator = _ShopGenerator(seed)
    sessions = [generator.session(number) for number in range(400)]
    sessions += [(f"copy{number}", *sessions[number % 3][1:]) for number in range(60)]
    orders = [generator.order(number) for number in range(60)]
    orders += [(f"copy{number}", *orders[0][1:]) for number in range(2)]
    requests, replies = generator.exchange()
    redelivered = [
        (20_000 + n, dt.datetime(2024, 4, 1), *sessions[n]) for n in range(5)
    ]
    return write_tables(
        output_dir,
        session_sources=sessions,
        session_costs=[generator.cost(number) for number in range(80, 410)],
        conversions=orders,
        channel_weights=WEIGHTS,
        redistribution_rules=RULES,
        shared_user_ids=[
            (n, user, "crawler") for n, user in enumerate(["anonymous", None, "7"])
        ],
        weight_files=WEIGHT_FILES,
        csv_files=[generator.csv_file(file_id) for file_id in range(40)],
        session_feed=generator.feed(generator.session, range(350, 470), 200)
        + redelivered,
        cost_feed=generator.feed(generator.cost, range(300, 480), 200),
        conversion_feed=generator.feed(generator.order, range(50, 80), 60),
        journey_requests=requests,
        scoring_replies=replies,
    )
