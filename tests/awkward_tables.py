"""Small randomized source tables with edge cases: nulls, ties, duplicates and skewed keys.

All data is synthetic, including the malformed API responses and CSV records.
"""

import csv
import io
import itertools
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import (
    to_decimal,
    count,
    nightly_fetch_time,
    make_response,
    write_table,
)
from tillbook.schemas import PURCHASE_CSV, SALES_CSV

PRODUCT_NAMES = [
    *["CABLE"] * 8,
    "cable",
    " CABLE\t",
    'MONITOR DRUMVEL 23.8" FHD',
    "CAF\u00c9",
    "CAFE\u0301",
    "NA",
    "",
    " ",
    "two\r\nlines, \\",
    "\uff5e",
    "\U0001f50c",
    "null",
]
PARTY_NAMES = [
    *["Walk-in"] * 4,
    "Alfa",
    "alfa",
    "Zeta",
    "",
    "\uff5e",
    "\U0001f50c",
    'The "Shop", Ltd.',
]
QUANTITIES = [1, 1, 1, 2, 3, 0, -1, "0.1", "2.5"]
TOTALS = [10, 10, 20, 35, 700, 0, -7, "0.3", "1234567.8901"]
# Dates on and around the queries' default date boundaries.
HISTORY_DAYS = [
    "2023-12-31",
    "2024-06-30",
    "2024-10-02",
    "2024-12-19",
    "2024-12-23",
    "2024-12-31",
]
DOCUMENT_DAYS = [
    "2024-12-23",
    "2025-01-05",
    "2025-03-08",
    "2025-03-31",
    "2025-07-01",
    "2025-09-26",
]
PAGE_DAYS = ["2025-10-07", "2025-11-01"]
INVALID_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "null",
    "[null, 3]",
    '[{"id": "1"',
    "<html>",
    '{"code": 429}',
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def key(self, max_key):
        return 7 if self.random() < 0.3 else self.randint(-2, max_key)

    def day(self, anchor_dates):
        offset_days = self.choice([0, 1, -self.randrange(200)])
        return self.maybe(
            date.fromisoformat(self.choice(anchor_dates)) + timedelta(days=offset_days)
        )

    def time(self):
        # Includes the hour skipped by the US spring DST transition.
        return self.maybe(
            datetime(2025, 3, 9) + timedelta(seconds=self.randrange(5 * 3600))
        )

    def party(self):
        return self.maybe({"name": self.pick(PARTY_NAMES)})

    def amounts(self, *names):
        return {name: to_decimal(self.pick(TOTALS)) for name in names}

    def lines(self):
        def make_line():
            return {
                "id": self.pick(["1", "2", "-3", "x", "4.5"]),
                "name": self.pick(PRODUCT_NAMES),
                "quantity": to_decimal(self.pick(QUANTITIES)),
                **self.amounts("price", "total"),
            }

        return self.maybe(
            [self.maybe(make_line()) for _ in range(self.choice([0, 1, 1, 2, 5]))]
        )

    def invoice(self, anchor_dates):
        return {
            "id": self.key(160),
            "date": self.day(anchor_dates),
            "dueDate": self.day(anchor_dates),
            "datetime": self.time(),
            "client": self.party(),
            "seller": self.party(),
            "paymentMethod": self.pick(["cash", ""]),
            "status": self.pick(["open", "void", "VOID"]),
            "items": self.lines(),
            **self.amounts("total", "totalPaid"),
        }

    def bill(self, anchor_dates):
        return {
            "id": self.key(160),
            "date": self.day(anchor_dates),
            "type": self.pick(["bill"] * 6 + ["Bill"]),
            "provider": self.party(),
            "purchases": self.maybe({"items": self.lines()}),
            **self.amounts("total"),
        }

    def item(self, item_id):
        inventory = {
            "unit": "u",
            "availableQuantity": self.pick(["5", "-2", "0.5", "n/d"]),
            "initialQuantity": self.pick(["3", "0", "?"]),
            "initialQuantityDate": self.pick(["2023-01-31", "2023-02-30"]),
        }
        custom_fields = [
            self.maybe({"id": self.pick("277"), "value": self.pick(PARTY_NAMES)})
            for _ in range(self.randrange(5))
        ]
        keys = self.sample(sorted(inventory), self.choice([0, 1, 2, 3, 4, 4, 4]))
        return {
            "id": item_id,
            "name": self.pick(PRODUCT_NAMES[:-2] + ["UNSOLD"]),
            "inventory": self.maybe({key: inventory[key] for key in keys}),
            "customFields": self.maybe(custom_fields),
        }

    def stored_line(self, **others):
        return {
            "fecha": self.day(HISTORY_DAYS),
            "nombre": self.pick(PRODUCT_NAMES + [f"RARE {self.randrange(25)}"] * 3),
            "cantidad": to_decimal(self.pick(QUANTITIES)),
            "line_no": self.randrange(3),
            **self.amounts("precio", "total", "totalFact"),
            **others,
        }

    def sale(self):
        parties = {
            name: self.pick(PARTY_NAMES) for name in ("cliente", "metodo", "vendedor")
        }
        invoice_id = 2**40 if self.random() < 0.01 else self.key(110)
        return self.stored_line(id=invoice_id, hora=self.time(), **parties)

    def purchase(self):
        item_id = self.maybe(self.randrange(4000))
        return self.stored_line(
            id=item_id, bill_id=self.key(80), proveedor=self.pick(PARTY_NAMES)
        )

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def copies(self, documents):
        """Return documents in fetch order, including refetched versions and exact duplicates."""
        versions = [
            {**document, "fetched_at": nightly_fetch_time(day_offset)}
            for day_offset, document in enumerate(self.with_repeats(documents))
        ]
        return sorted(
            self.with_repeats(versions), key=lambda version: version["fetched_at"]
        )

    def page(self, resource):
        if self.random() < 0.35:
            return self.choice(INVALID_BODIES)
        factory = {"invoices": self.invoice, "bills": self.bill}.get(resource)
        documents = [
            factory(PAGE_DAYS) if factory else self.item(self.key(60)) for _ in range(6)
        ]
        for document in documents:
            valid_ids = [document["id"], str(document["id"])]
            document["id"] = self.choice(valid_ids * 5 + ["x", 1.5, None])
        payload = [
            {k: v for k, v in d.items() if self.random() > 0.03} for d in documents
        ]
        return json.dumps(payload, default=str)

    def responses(self):
        rows = []
        for run in range(24):
            listing = {
                "run": run // 2,
                "resource": ["invoices", "bills", "items"][run % 3],
            }
            start = self.choice([0, 7, 60])
            for _ in range(self.randrange(4)):
                total = self.choice([0, 60, 67, "125", 125, None, "many"])
                rows.append(
                    count(len(rows), total, start=self.choice([start, 0]), **listing)
                )
            for offset in self.choices(range(start, 130, 30), k=6):
                body = self.page(listing["resource"])
                rows.append(make_response(len(rows), body, start=offset, **listing))
        return [{**row, "status": self.pick([200, 200, 401])} for row in rows]

    def recorded_syncs(self):
        rows = []

        def add_response(body, **request):
            rows.append(
                {
                    **make_response(len(rows), body, **request, **listing),
                    "pass_no": pass_no,
                }
            )

        for run, pass_no in itertools.product(range(12), (1, 2, 3)):
            listing = {"run": run, "resource": ["invoices", "bills", "items"][run % 3]}
            start = 7 * (run % 2)
            totals = [start + delta for delta in (5, 5, 5, 5, 5, 0, 36)] + [None]
            for _ in range(self.choice([1, 1, 2])):
                add_response(
                    {"metadata": {"total": self.choice(totals)}},
                    kind="count",
                    start=start,
                )
            for offset in self.choices([start, start, start + 1, start + 30], k=3):
                add_response(self.page(listing["resource"]), start=offset)
            for _ in range(self.choice([0, 1, 1, 2])):
                add_response(
                    {"metadata": {"total": self.choice(totals)}},
                    kind="recount",
                    start=start,
                )
        return [{**row, "status": self.pick([200, 200, 401])} for row in rows]

    def csv_records(self, make_row, schema):
        return [
            {"record_no": n, "record": self.csv_record(make_row(), schema)}
            for n in range(200)
        ]

    def csv_record(self, row, schema):
        fields = [row[name] for name in schema.names]
        if self.random() < 0.1:
            fields[self.randrange(8)] = self.choice(["2022-02-30", "1" * 15, "#N/A"])
        fields = self.choice(
            [fields] * 20 + [fields[:5], [*fields, None], schema.names, []]
        )
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write each source table as three Parquet files in arrival order."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "api_pages": generator.responses(),
        "invoices": generator.copies(
            [generator.invoice(DOCUMENT_DAYS) for _ in range(250)]
        ),
        "bills": generator.copies([generator.bill(DOCUMENT_DAYS) for _ in range(250)]),
        "catalog_items": [
            generator.item(item_id) for item_id in generator.sample(range(60), 40)
        ],
        "sales_history": generator.with_repeats([generator.sale() for _ in range(500)]),
        "purchase_history": generator.with_repeats(
            [generator.purchase() for _ in range(300)]
        ),
        "purchase_csv": generator.csv_records(generator.purchase, PURCHASE_CSV),
        "sales_csv": generator.csv_records(generator.sale, SALES_CSV),
        "sync_responses": generator.recorded_syncs(),
        "service_products": [
            {"nombre": "CABLE", "proveedor": None},
            {"nombre": "REPAIR"},
        ],
    }
    for name, rows in tables.items():
        for part in range(3):
            write_table(
                data_dir,
                name,
                rows[part * len(rows) // 3 : (part + 1) * len(rows) // 3],
            )
