"""Generate input tables by sampling from small pools of edge-case values.

All data is synthetic, including the names and the deliberately corrupted text. The pools are small
so that ties, duplicates and boundary values occur often. The data is also skewed: one order,
account, row ID and landing file each make up about a third of their table.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq

from salestrata.schemas import LANDING_COLUMNS, LANDING_HEADERS
from salestrata.sources.inputs import INPUT_SCHEMAS
from tests.helpers import make_arrow_table, utc

BAD_DATES = [
    None,
    "",
    "n/a",
    "8/1/2018",
    "08/01/2018 ",
    " 08/01/2018",
    "2018-01-08",
    "2018-1-8",
    "8.1.2018",
    "31/02/2018",
    "29/02/2019",
    "00/01/2018",
    "01/13/2018",
    "01/01/0000",
    "08/01/18",
    "8/1.2018",
    "08/01/2018 10:00",
    "08/01/2018\n",
    "\t08/01/2018",
    "٠٨/٠١/٢٠١٨",
    "08/01/+2018",
    "31.4.2019",
]
BOUNDARY_DATES = [
    date(2019, 8, 31),
    date(2019, 8, 1),
    date(2019, 7, 31),
    date(2019, 2, 28),
    date(2019, 2, 27),
    date(2018, 8, 31),
    date(2018, 8, 30),
    date(2018, 8, 28),
    date(2018, 8, 27),
    date(2019, 6, 1),
]
SHIP_MODES = [None, "", "Air", "Air", "air", "Air ", "Sea", "a||b", "a"]
CITIES = [None, "", "b", "Sea", "Zoë", "Zoë", "ｚ", "\U0001d467", 'Old, "Town"', "a\\"]
CUSTOMER_NAMES = [
    None,
    "",
    " ",
    "Cher",
    " Lead",
    "A  B",
    "Mary Jo Ann ",
    "Tab\tBed",
    "No Break",
    "#1 Fan",
]
SEGMENTS = [None, "Home", "Home", "home", "Trade", ""]
COUNTRIES = [None, "North", "North", "South", "South "]
AMOUNTS = [
    None,
    0.125,
    -0.125,
    2.675,
    19.99,
    -7.5,
    0.004,
    1e15,
    float("nan"),
    float("-inf"),
]
FILE_NAMES = [
    "plain.csv",
    "with space (1).csv",
    "a+b 100%.csv",
    "_hidden.csv",
    ".dot.csv",
    "k=v:[x]{y}*.csv",
    "%41ü.csv",
    "upper.CSV",
    "copy.csv.bak",
]
HEADERS = [
    LANDING_HEADERS,
    [header.replace(" ", "") for header in LANDING_HEADERS],
    LANDING_HEADERS[:13],
    [
        *LANDING_HEADERS,
        "ship_mode",
        "",
        "Sub-Category",
        "GiftWrap",
        "Promised",
        "Units",
        "--",
    ],
    [*LANDING_HEADERS[:11], "Category", "Product ID", 'Name, "long"', "Sales Amount"],
]
EXTRA_FIELDS = {
    "GiftWrap": ["true", "FALSE", ""],
    "Promised": ["2019-02-28", "2020-02-29"],
    "Units": ["007", "-2147483648", "+5", "0"],
}
EDGE_CASE_JSON = [
    "",
    "  ",
    "[]",
    '[{"Row ID": 1}]',
    "null",
    "7",
    '"text"',
    "{}",
    '{"Row ID": 1} trailing',
    '{"Row ID": 1}{"Row ID": 2}',
    '{"Row ID": 1},{"Row ID": 2}',
    '{"Row ID": 1}]',
    "{'Row ID': 1}",
    '{"Row ID": 1',
    ' {"Row ID": "1", "City": "x"} ',
    '{"Row ID": 1.0, "Sales Amount": 3}',
    '{"Row ID": 9223372036854775808, "City": "y"}',
    '{"row id": 5, "Postal Code": 1234}',
    '{"Sales Amount": "NaN", "City": ""}',
    '{"Sales Amount": "1.5", "Row ID": "", "City": "z"}',
    '{"Other": {"Row ID": 3}, "Sales Amount": 1e2, "City": "\\u00e9\\n\\""}',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, prefix: str, cardinality: int) -> str | None:
        if self.chance(0.35):
            return f"{prefix}hot"
        if self.chance(0.1):
            return self.pick(
                [None, None, "", " ", f"{prefix}1 ", f"{prefix.lower()}1", "007"]
            )
        return f"{prefix}{self.random.randrange(cardinality)}"

    def day(self) -> date:
        if self.chance(0.2):
            return self.pick(BOUNDARY_DATES)
        return date(2019, 8, 31) - timedelta(days=self.random.randrange(700))

    def date_text(self) -> str | None:
        return self.pick(BAD_DATES) if self.chance(0.1) else f"{self.day():%d/%m/%Y}"

    def instant(self):
        """Return a random timestamp, usually on or next to a time boundary used by a job."""
        day = self.day()
        base_time = self.pick(
            [utc(day.year, day.month, day.day, self.pick([0, 12]))] * 6
            + [
                utc(2019, 3, 1, 7),
                utc(2019, 9, 1, 7),
                utc(2019, 6, 1, 12),
                utc(2020, 12, 31),
            ]
        )
        return base_time + timedelta(microseconds=self.pick([-1, 0, 0, 0, 0, 1]))

    def line(self) -> dict:
        num_keys = self.size // 5
        name_suffix = self.random.randrange(self.size // 8)
        return {
            "row_id": self.pick(
                [None, 1, 1, 1, *self.random.sample(range(self.size), 5)]
            ),
            "order_id": self.key("O", num_keys),
            "order_date": self.date_text(),
            "ship_date": self.date_text(),
            "ship_mode": self.pick(SHIP_MODES),
            "customer_id": self.key("C", num_keys),
            "customer_name": (
                self.pick(CUSTOMER_NAMES)
                if self.chance(0.3)
                else f"Ann  Person{name_suffix}"
            ),
            "segment": self.pick(SEGMENTS),
            "country": self.pick(COUNTRIES),
            "city": self.pick(CITIES),
            "postal_code": self.pick([None, "", f"{self.random.randrange(12):05d}"]),
            "product_id": f"P{int(self.random.paretovariate(0.6))}",
            "category": self.pick([None, "Garden"]),
            "product_name": self.pick(
                [None, 'Pan 32"', '""', " padded ", 'a, "b"' * 5]
            ),
            "sales_amount": self.pick(AMOUNTS),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 15)
        self.random.shuffle(rows)
        return rows

    def bronze(self) -> list[dict]:
        lines = self.with_repeats([self.line() for _ in range(self.size)])
        load_metadata = {"execution_datetime": utc(2019, 9, 1, 6)}
        return [
            line | load_metadata | {"file_path": self.pick(["a", "B", "c d"])}
            for line in lines
        ]

    def details(self) -> dict:
        """Return low-cardinality attributes so that consecutive order versions often match."""
        return {
            "ship_date": self.pick([None, None, "28/02/2019"]),
            "ship_mode": self.pick([None, "Air", "Air"]),
            "city": self.pick([None, "Air"]),
        }

    def history(self, bronze_rows: list[dict]) -> list[dict]:
        def parse_date(text):
            return (
                None
                if text in BAD_DATES
                else date(*map(int, reversed(text.split("/"))))
            )

        versions = []
        for line in bronze_rows:
            if self.chance(0.4):
                order_id = self.key("O", self.size // 4)
                line = self.details() | {"order_id": order_id, "order_date": None}
            is_current = self.chance(0.7)
            versions.append(
                {
                    **{name: line[name] for name in ("order_id", "ship_mode", "city")},
                    **{
                        name: parse_date(line[name])
                        for name in ("order_date", "ship_date")
                    },
                    "is_current": is_current,
                    "start_date": (start := self.instant()),
                    "end_date": self.pick(
                        [utc(2020, 12, 31) if is_current else start, self.instant()]
                        + [start + timedelta(hours=12 * self.random.randrange(6))] * 3
                    ),
                    "file_path": "gold",
                    "execution_datetime": utc(2019, 8, 31, 7),
                }
            )
        return self.with_repeats(versions)

    def extracts(self) -> list[dict]:
        extract_dates = [date(2019, 8, day) for day in (27, 28, 30, 31)]
        rows = [self.line() | self.details() for _ in range(self.size)]
        for row in rows[:20]:
            row["city"] = self.pick(
                ["two\nlines", "two\r\nlines", "\r", " ", *CITIES[2:]]
            )
        # CSV can't distinguish empty strings from null, so avoid them in the gold sales columns.
        rows = [row | {"order_id": row["order_id"] or None} for row in rows]
        return self.with_repeats(
            [row | {"extract_date": self.pick(extract_dates)} for row in rows]
        )

    def updates(self) -> list[dict]:
        def make_message(update_id: int) -> dict:
            changed_at = utc(2019, 9, 1) + timedelta(
                hours=self.random.randrange(80), microseconds=self.pick([-1, 0, 0, 1])
            )
            delay = timedelta(
                hours=self.pick([0, 1, 24, 70]), microseconds=self.pick([-1, 0, 1])
            )
            line = self.line() | (self.details() if self.chance(0.8) else {})
            timestamps = {"changed_at": changed_at, "delivered_at": changed_at + delay}
            return line | timestamps | {"update_id": update_id}

        return self.with_repeats(
            [make_message(update_id) for update_id in range(self.size)]
        )

    def csv_text(self, fields) -> str:
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    def csv_record(self, header) -> str:
        if self.chance(0.04):
            return self.pick(
                ["", "   ", "\t", "\x1a", "Rows: 5", ",", '""', self.csv_text(header)]
            )
        line = self.line()
        if self.chance(0.1):
            line["row_id"] = self.pick(
                ["-5", "+5", "1.0", " 5", "9" * 18, "9" * 19, "1,000", "05"]
            )
            line["sales_amount"] = self.pick(
                ["1.204,50", "1e3", ".5", "5.", "1d", " 2", "-3"]
            )
        if self.chance(0.002):
            line["product_name"] = 'long "one", ' * 2000
        fields = [line[name] for name in LANDING_COLUMNS]
        fields += [self.pick(EXTRA_FIELDS.get(name, ["x", ""])) for name in header[15:]]
        num_fields = len(header) + (self.pick([-9, -1, 1]) if self.chance(0.1) else 0)
        return self.csv_text([*fields, ""][:num_fields])

    def archive(self) -> list[dict]:
        lines_by_file = {"blank.csv": ["", " "], "only header.csv": ["Row ID,Lonely"]}
        for i, name in enumerate(FILE_NAMES):
            header = HEADERS[i % len(HEADERS)]
            leading_blanks = self.pick([[], [], ["", "  "]])
            header_line = self.pick(["", "﻿"]) + self.csv_text(header)
            count = self.size // (2 if i == 0 else 10)
            lines_by_file[name] = [
                *leading_blanks,
                header_line,
                *(self.csv_record(header) for _ in range(count)),
            ]
        order_lines = [
            self.line() | {"sales_amount": self.pick(AMOUNTS[:8])} for _ in range(50)
        ]
        json_records = [
            dict(zip(LANDING_HEADERS, line.values())) for line in order_lines
        ]
        lines_by_file["records.json"] = [
            json.dumps(record, ensure_ascii=self.chance(0.5)) for record in json_records
        ]
        lines_by_file["odd ones.json"] = EDGE_CASE_JSON
        rows = []
        for name, file_lines in lines_by_file.items():
            arrived_at = utc(2019, 1, 1) + timedelta(
                seconds=self.pick([-90, -1, 0, 500])
            )
            rows += [
                (name, 3 * i + 1, arrived_at + timedelta(seconds=i % 3), text)
                for i, text in enumerate(file_lines)
            ]
        self.random.shuffle(rows)
        return rows

    def exports(self) -> list[dict]:
        """Generate daily exports: baseline, at the size threshold, missing, below it, and large."""
        header = [*LANDING_HEADERS, *EXTRA_FIELDS, "Sub-Category", "No. of `Bins`"]
        rows = []
        misquoted = ['1,Oq,,,,,"Never, closed,Home', '2,Oq,,,,,In"side,Ho"me']
        for day, count in enumerate([50, 40, 0, 39, self.size // 8], 24):
            records = filter(str.strip, iter(lambda: self.csv_record(header), None))
            data_lines = [
                text for text in islice(records, 2 * count) if "Row ID" not in text
            ]
            export_lines = [*misquoted, "\t", *data_lines][:count]
            lines_by_file = (
                {"100% +1.csv": export_lines[::2], "shop (b).csv": export_lines[1::2]}
                if count
                else {}
            )
            for name, lines in (lines_by_file | {"late.csv.part": data_lines}).items():
                numbered_lines = enumerate([" ", self.csv_text(header), "", *lines], 1)
                rows += [(date(2019, 8, day), name, *line) for line in numbered_lines]
        self.random.shuffle(rows)
        return rows

    def forms(self) -> list[dict]:
        return self.with_repeats(
            [self.line() | {"form_id": n} for n in range(self.size // 4)]
        )


def write_inputs(folder: Path, **tables) -> str:
    """Write the input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_inputs(folder: Path, seed: int = 1, size: int = 4500) -> str:
    generator = EdgeCaseGenerator(seed, size)
    bronze_rows = generator.bronze()
    return write_inputs(
        folder,
        landing_lines=generator.archive(),
        bronze_lines=bronze_rows,
        order_history=generator.history(bronze_rows),
        daily_extracts=generator.extracts(),
        line_updates=generator.updates(),
        export_lines=generator.exports(),
        account_forms=generator.forms(),
    )
