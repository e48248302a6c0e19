"""Generate a small synthetic dataset far dirtier than real traffic, including deliberately malformed messages.

Values are sampled from small pools to produce duplicate IDs, tied timestamps and timestamps exactly on boundaries.
Keys are skewed: one user and one item account for over a third of the rows.
"""

import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.builders import INPUT_TABLE_SPECS, md5

# Times near the queries' midnight cutoffs and near DST gaps and overlaps in the test time zones.
_BASE_TIMES = (
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 4, 23),
    datetime(2024, 2, 25, 23),
    datetime(2024, 3, 8, 23),
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 3, 10, 23),
    datetime(2024, 3, 19, 23),
    datetime(2024, 3, 31, 1, 30),
    datetime(2024, 10, 27, 1, 30),
)
_EVENT_TYPES = ("LOGIN", "ACTION", "ACTION", "PROFILE_UPDATE", "PLATFORM_UPDATE")
_ACTION_TYPES = ("view", "view", "click", "like", "purchase", "purchase", "view ", None)
_ACTION_VALUES = (
    "0.5",
    "0.25",
    "-1e1",
    "+2",
    "NaN",
    "0,5",
    " 1",
    "1e999",
    ".5",
    "",
    None,
    "é🌲" * 9000,
)
_PLATFORMS = ("Slate", "slate", "Slate ", "Kiosk", "É", "é", "🌲" * 50)
_PROFILES = (
    ("free", "Oslo"),
    ("basic", "Oslo"),
    ("free", 'Brö "l"'),
    ("ab", "c"),
    ("a", "bc"),
    (None, ""),
    ("", None),
)
_EDGE_CASE_VALUES = (
    None,
    "",
    "007",
    " 7",
    "+3",
    7.0,
    True,
    2**31,
    "x" * 21,
    "x" * 51,
    "2024-02-30T00:00:00",
    "true",
)
_MALFORMED_MESSAGES = (
    None,
    b"",
    b" \t",
    b"null",
    b"[{}]",
    b"{}",
    b'{"event_type": "LOGIN"',
    b"{'a': 1}",
    b'{"a": "\xe9"}',
)


class _DataGenerator(random.Random):
    def time(self) -> datetime:
        offset = timedelta(
            minutes=15 * self.randrange(10),
            microseconds=self.choice((0, 0, 0, 1, 500_000)),
        )
        return self.choice(_BASE_TIMES) + offset

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.06 else value

    def skewed(self, pool_size: int) -> int:
        return 7 if self.random() < 0.35 else self.randrange(pool_size)

    def audit(self) -> tuple:
        return self.maybe(self.time()), self.maybe(
            self.choice(("backfill", "Backfill"))
        )

    def event(self) -> dict:
        event_type = self.choice(_EVENT_TYPES)
        level, city = self.choice(_PROFILES)
        fields = {
            "event_id": f"e{self.randrange(400)}",
            "event_type": event_type,
            "timestamp": self.time().isoformat(self.choice("T "))
            + self.choice(("", "Z", "+00:00", "-05:00")),
        } | {
            "LOGIN": {"user_id": self.skewed(14), "platform": self.choice(_PLATFORMS)},
            "ACTION": {
                "user_id": self.skewed(14),
                "content_id": self.skewed(30),
                "action_type": self.choice(_ACTION_TYPES),
                "action_value": self.choice(_ACTION_VALUES),
            },
            "PROFILE_UPDATE": {
                "user_id": self.skewed(14),
                "subscription_level": level,
                "city": city,
            },
            "PLATFORM_UPDATE": {
                "platform": self.choice(_PLATFORMS),
                "version": self.choice(("8.1", "8.10")),
                "is_stable": self.choice((True, False, "false")),
            },
        }[
            event_type
        ]
        for key in list(fields):
            if self.random() < 0.02:
                del fields[key]
            elif self.random() < 0.08:
                fields[key] = self.choice(_EDGE_CASE_VALUES)
        return fields | self.choice(
            ({}, {}, {}, {"context": {"user_id": None}}, {"User_Id": [1], "": "null"})
        )

    def text(self, fields: dict) -> str:
        text = json.dumps(
            fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice((None, None, 1)),
        )
        return (
            '{"user_id": 0, ' + text[1:]
            if self.random() < 0.05
            else text + self.choice(("", "", "\r\n"))
        )

    def message(self) -> bytes | None:
        body = self.text(self.event()).encode()
        return (
            self.choice((*_MALFORMED_MESSAGES, body + b" x", body + body))
            if self.random() < 0.06
            else body
        )

    def tables(self, rows: int) -> Iterable[Iterable[tuple]]:
        """Yield the rows for each table in `INPUT_TABLE_SPECS`, in order."""
        yield [self.app_event() for _ in range(rows // 10)] * 2
        yield [
            (self.choice((0, 0, 1, 5)), n + n // 7, self.time(), self.message())
            for n in range(rows)
        ]
        consumer_groups = ("stage_loader_group", "other")
        yield [
            (
                self.choice(consumer_groups),
                self.choice((0, 1, 9)),
                self.randrange(rows),
                self.choice(_BASE_TIMES[:2]),
            )
            for _ in range(rows // 30)
        ]
        yield [self.stage_row(3 * n - 5) for n in range(rows)]
        for pool_size in (rows // 80, rows // 40):
            key_variants = [(n, self.maybe(n)) for n in range(pool_size)] + [
                (f"00{n}", n) for n in range(pool_size // 2)
            ]
            yield [
                (md5(raw_key), business_key, *self.audit())
                for raw_key, business_key in key_variants
            ]
        yield [(md5(name), name, *self.audit()) for name in _PLATFORMS[: min(rows, 6)]]
        yield [
            self.link_row(n, md5(self.choice(_PLATFORMS))) for n in range(0, rows, 3)
        ]
        yield [
            self.link_row(
                n,
                md5(self.skewed(30)),
                self.choice(_ACTION_TYPES),
                self.choice(_ACTION_VALUES),
            )
            for n in range(0, 2 * rows, 3)
        ]
        yield self.satellite_rows(
            (self.skewed(14), self.choice(_PROFILES)) for _ in range(rows // 20)
        )
        releases = [
            (f"8.{n}", is_stable) for n in range(3) for is_stable in (True, False, None)
        ]
        yield self.satellite_rows(
            (self.choice(_PLATFORMS), self.choice(releases)) for _ in range(rows // 30)
        )
        yield [
            (
                2 * n,
                self.choice((0, 1)),
                self.randrange(rows),
                self.choice((self.message(), self.choice(_MALFORMED_MESSAGES))),
            )
            for n in range(2 * rows)
        ]

    def app_event(self) -> tuple:
        values = (
            f"e{self.randrange(40)}",
            self.choice(
                (*_EVENT_TYPES[:2], "LOGOUT", *_EVENT_TYPES[3:], "x" * 50, "x" * 51)
            ),
            self.time(),
            self.choice((7, 2**40)),
            self.choice(_PLATFORMS),
            self.choice((-1, 2**31)),
            self.choice(_ACTION_TYPES),
            self.choice((*_ACTION_VALUES, "4.2E-4", "a\\\n\t\x00")),
            *self.choice(_PROFILES),
            "8.10",
            self.random() < 0.5,
        )
        return tuple(map(self.maybe, values))

    def stage_row(self, row_id: int) -> tuple:
        fields = self.event()
        event_type = (
            fields["event_type"]
            if fields.get("event_type") in _EVENT_TYPES
            else self.choice(("login", "ACTION"))
        )
        payload = (
            self.choice(("[1]", "{", "7"))
            if self.random() < 0.02
            else self.text(fields)
        )
        return row_id, *map(
            self.maybe,
            (event_type, payload, self.time(), self.time(), self.random() < 0.3),
        )

    def link_row(
        self, event_number: int, other_hub_key: str, *attributes: str | None
    ) -> tuple:
        hub_keys = self.maybe(md5(self.skewed(14))), self.maybe(other_hub_key)
        return (
            md5(f"e{event_number}"),
            *hub_keys,
            *attributes,
            self.maybe(self.time()),
            *self.audit(),
        )

    def satellite_rows(self, states: Iterable[tuple]) -> list[tuple]:
        rows = {}
        for business_key, attributes in states:
            hash_input = "".join(
                json.dumps(value) if isinstance(value, bool) else value or ""
                for value in attributes
            )
            key = md5(business_key), md5(hash_input if self.random() < 0.9 else "stale")
            valid_from = (
                self.time()
                if isinstance(business_key, str)
                else self.maybe(self.time())
            )
            rows[key] = (
                *key,
                *attributes,
                valid_from,
                self.maybe(datetime(9999, 12, 31)),
                self.maybe(True),
            )
        return list(rows.values())


def write(output_dir: Path, rows: int, seed: int = 1) -> str:
    for spec, records in zip(
        INPUT_TABLE_SPECS, _DataGenerator(seed).tables(rows), strict=True
    ):
        row_dicts = [dict(zip(spec.columns, record, strict=True)) for record in records]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, to_arrow_schema(spec.schema)),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)
