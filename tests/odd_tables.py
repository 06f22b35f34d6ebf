"""Small input tables covering the edge cases that their schemas allow.

All values, including the malformed ones, are synthetic. They are sampled from short lists, so
ties, duplicates, conflicts and nulls are common, and each key is skewed towards one hot value.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.operators.exports import HEADER
from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources.tables import get_table_path

SENTINEL_DATE = datetime(2227, 1, 1)
# The last two codes sort differently by code point than by UTF-16 code unit.
CODES = [
    None,
    "DOT",
    "POST",
    "D",
    "post",
    "",
    "10 ",
    *map(str, range(10, 24)),
    "～",
    "🎁",
]
NAMES = ["", " ", "Unknown", "MUG", "mug", " Mug \tRED ", "MUG RED", "CRÈME", "CRÈME"]
REMARKS = [
    "11",
    "12\n",
    "１２",
    "99",
    "came coded as 11",
    "Came Coded As 23",
    "came coded as 99",
    "wrongly marked 1-2",
    "PICNIC SET",
    "NOTEBOOK",
    "pallet got wet",
    "short?",
    "sunset, not set",
    "(back store) n.b.",
    "nxbx",
    "éwet",
    "wet2",
    "water damage, missing",
    "x" * 5000 + " lost",
]
COUNTRIES = ["Aldermoor", "aldermoor", "Aldermoor ", "", "Unknown", "Fjellrøy"]
QUANTITIES = [None, 0, 1, 1, 1, 2, 2, 3, 6, -1, 2**31 - 1]
PRICES = [0.0, 0.1, 0.3, 0.3, 1.5, 1.5, 1.5, 3.0, 3.0, 0.1234, 150.0, -1.5]
BAD_INTEGERS = [
    "",
    " 7 ",
    "+7",
    "7.9",
    "-6.5",
    "1e2",
    "1,000",
    "NaN",
    "+-8",
    "７",
    "9" * 20,
    "3000000000",
]
BAD_PRICES = [
    "",
    "tbc",
    "1,25",
    " 1.5\t",
    ".5",
    "5.",
    "15E-1",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "-0",
]
BAD_DATES = [
    "",
    "2023-02-29 10:00:00",
    "2024-01-01",
    "2024-01-01T10:00:00",
    "2024-01-01 24:00:00",
    " 2024-01-01 10:00:00",
    "2024-1-1 10:00:00",
    "01/02/2025 10:00",
    "2025-01-01 10:00:00.5",
]
RECORDS = [
    HEADER,
    "",
    " ",
    "Page 1",
    "a,b,c,d,e,f,g,h",
    ",,,,,,,",
    'a,"",""""," x,y ",e,f,g,"h"""',
    "a,b,c,d,e,f,g",
    "a,b,c,d,e,f,g,h,",
    'a,b"c,c,d,e,f,g,h',
    'a,"b"c,c,d,e,f,g,h',
    'a,b,"c,d,e,f,g,h',
    'a,b\\,"c\\",d,e,f,g,h\n',
    "a;b;c;d;e;f;g;h",
    ' "a",b,c,d,e,f,g,h',
    '#,🎁,"' + 'x"",' * 20000 + '",d,e,f,g,h',
]
TERMS = [
    ("wet", "decay"),
    ("WET", "damage"),
    ("", "none"),
    ("set", "entry"),
    ("not", "entry"),
    ("short?", "count"),
    ("?", "entry"),
    ("(back store)", "entry"),
    ("n.b.", "entry"),
    ("water damage", "decay"),
    ("missing", "loss"),
    ("missing", "count"),
    ("lost", "loss"),
    ("lost", "loss"),
    ("\\E[", "entry"),
    (" ", "space"),
    ("È", "accent"),
    ("🎁", "gift"),
]


class _ShopDataGenerator(random.Random):
    def hot(self, hot_value, alternatives):
        return hot_value if self.random() < 1 / 3 else self.choice(alternatives)

    def now_and_then(self, default, alternatives, probability=0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def lines(self, num_invoices, timestamps):
        """Yield typed invoice lines, most of which are consistent with their invoice header."""
        customers = [-1, *range(1, 30)]
        for number in range(num_invoices):
            prefix = self.choice(["", "", "", "", "C", "C", "c"])
            invoice_no = self.now_and_then(f"{prefix}{number}", ["2727272727", "", "1"])
            timestamp = self.choice(timestamps)
            customer = self.hot(7, customers)
            country = self.now_and_then(COUNTRIES[customer % 3], COUNTRIES)
            for _ in range(self.choice([1, 1, 2, 4, 12])):
                code = self.hot("10", CODES)
                quantity = self.choice(QUANTITIES)
                line = [
                    invoice_no,
                    code,
                    self.now_and_then(f"ITEM {code}", NAMES, 0.01),
                    -quantity if quantity and prefix == "C" else quantity,
                    self.now_and_then(timestamp, timestamps),
                    self.choice(PRICES),
                    self.now_and_then(customer, customers),
                    country,
                ]
                yield from [line] * self.now_and_then(1, [2, 5])

    def soiled(self, line):
        noisy_line = [
            *line[:2],
            self.now_and_then(line[2], NAMES + REMARKS, 0.4),
            *line[3:],
        ]
        return [self.now_and_then(value, [None], 0.15) for value in noisy_line]

    def keyed(self, line):
        malformed_values = {
            3: BAD_INTEGERS,
            4: BAD_DATES,
            5: BAD_PRICES,
            6: BAD_INTEGERS,
        }
        fields = [None if value is None else str(value) for value in self.soiled(line)]
        return [
            self.now_and_then(field, malformed_values.get(i, [field]))
            for i, field in enumerate(fields)
        ]

    def revision(self, revision_id, timestamps):
        lines = [self.soiled(line) for line in self.lines(1, timestamps)]
        return [
            revision_id,
            str(self.randrange(-5, 40)),
            datetime(2025, 1, self.randint(1, 2)),
            self.now_and_then(
                "replace", ["void", "void", "VOID", "hold", "", None], 0.4
            ),
            lines[0][4],
            *lines[0][6:],
            self.now_and_then([(*line[1:4], line[5]) for line in lines], [None, []]),
        ]

    def resent(self, rows):
        rows = rows + self.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet; any table missing from `tables` is written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pyarrow.Table.from_pylist(
            records, to_arrow_schema(schema, timestamp_utc=False)
        )
        pyarrow.parquet.write_table(table, get_table_path(str(output_dir), name))
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = _ShopDataGenerator(seed)
    days = [
        datetime(2023, 1, 1) + timedelta(generator.randrange(731)) for _ in range(30)
    ]
    boundary_times = [
        datetime(2024, 1, 1),
        datetime(2024, 10, 1),
        datetime(2024, 12, 31, 23, 59, 59),
    ]
    past_times = [
        day + timedelta(hours=hour) for day in days for hour in (0, 13)
    ] + boundary_times
    recent_times = [
        datetime(2025, 1, 1) + timedelta(day, second)
        for day in (-1, 0, 3, 30, 31, 45)
        for second in (0, 1799, 1800, 3600, 5401, 86399)
    ]
    feed = [
        [
            line_id,
            generator.choice(recent_times) + timedelta(2),
            *generator.soiled(line),
        ]
        for line_id, line in enumerate(generator.lines(250, recent_times))
    ]
    raw = [
        generator.keyed(line)
        for line in generator.lines(
            250, past_times[-12:] + recent_times[::3] + [SENTINEL_DATE]
        )
    ]
    null_quantity_line = [
        "900",
        "10",
        "ITEM 10",
        None,
        past_times[0],
        1.5,
        99,
        "Aldermoor",
    ]
    labels = [
        (generator.choice([None, *NAMES, *REMARKS]), generator.random() < 0.5)
        for _ in range(60)
    ]
    tables = {
        "raw_lines": raw + raw[:50] + [[None] * 8] * 3,
        "ledger_lines": [
            *generator.lines(400, past_times + [SENTINEL_DATE]),
            null_quantity_line,
        ],
        "feed_lines": generator.resent(feed),
        "invoice_revisions": generator.resent(
            [generator.revision(number, past_times) for number in range(80)]
        ),
        "export_records": [
            (name, number, text)
            for name in "ab"
            for number, text in enumerate(RECORDS, start=1)
        ],
        "description_labels": [(number, *label) for number, label in enumerate(labels)],
        "remark_terms": TERMS,
    }
    # Simulate the order desk re-entering every other order under its own invoice number.
    reentered_lines = [
        line for line in tables["ledger_lines"] if line[0][-1:] in "02468"
    ]
    tables["desk_lines"] = [
        [f"{invoice_no}D", *rest] for invoice_no, *rest in reentered_lines
    ]
    return write_tables(output_dir, tables)
