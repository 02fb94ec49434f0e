"""Small edge-case input tables with nulls, duplicates, ties, unusual text and hot keys holding a third of the rows.

All products, figures and deliberately corrupted records here are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from debutcast.sources.csv_records import FEEDS
from debutcast.sources.schemas import (
    DOUBLE,
    LABEL,
    NUMERIC_FEATURES,
    SCHEMAS,
    TEXT,
    TEXT_FEATURES,
    file_schema,
)

# The last two IDs sort differently by code point than by UTF-16 code unit.
OLD_IDS = [f"S{number}" for number in range(88)] + ["s1", "S1 ", "S～", "S\U0001f45f"]
NEW_IDS = [f"N{number}" for number in range(30)]

WORDS = "wool trail boot sock light warm dry grip mesh 2in1 knit rain city snow fleece zip hood cuff".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "---",
    "\t",
    ' say "hi", then\\ ',
    "two\nlines",
    "cr\r\nlf\r",
    "#1 NULL",
    '"',
    "\\",
    "Crème 軽い ⭐ 👟",
    "KNIT Wool",
]
HINTS = [
    "category=Shoes",
    " Category = shoes ",
    "category=Tops",
    "subcategory=Boots",
    "gender~All",
    "gender~Kids",
    "GENDER~all",
    "brand~A",
    "brand=b",
    "fit~a=b",
    "season~Cold",
    "channel=Outlet",
    "no operator",
    "fit=",
    "=Close",
    " ",
    "",
]
BAD_VALUES = [
    "1.0",
    "1e2",
    " 7 ",
    "+7",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "5d",
    "0x1F",
    "99999999999",
    "9" * 20,
]
BAD_VALUES += [
    "2025-02-30",
    "2025-2-3",
    "2025-02-03 10:00",
    " 2024-02-29 ",
    "\t7",
    "7\n",
    "٣",
    ".5",
    "-",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, guaranteeing nothing beyond each table's data contract."""
    generator = _RandomDataGenerator(seed)
    tables = {
        "product_catalog": [
            generator.catalog_row(product_id) for product_id in generator.most(OLD_IDS)
        ],
        "new_products": [generator.new_product(product_id) for product_id in NEW_IDS],
        "product_embeddings": generator.embeddings(),
        "analog_matches": generator.with_copies(generator.matches()),
        "scale_features": [
            generator.features(item_id) for item_id in generator.most(OLD_IDS + NEW_IDS)
        ],
        "weekly_door_sales": generator.with_copies(generator.reports()),
    }
    tables["catalog_edits"] = generator.with_copies(
        generator.edits(tables["product_catalog"])
    )
    tables.update(
        {name: generator.with_copies(rows) for name, rows in generator.series().items()}
    )
    tables["csv_records"] = generator.records(tables)
    return tables


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def most(self, values):
        return [value for value in values if self.random() < 0.92]

    def skewed(self, values):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def text(self):
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_TEXTS)
        phrases = [
            " ".join(self.choices(WORDS, k=self.randint(1, 9))) for _ in range(9)
        ]
        return self.skewed(["Wool sock, warm", *phrases])

    def attributes(self):
        return {
            "brand": self.maybe(self.choice(["A", " a", "B"])),
            "title": self.choice(EDGE_CASE_TEXTS),
            "category": self.maybe(
                self.choice(["Shoes"] * 6 + ["Tops", "shoes ", ""]), 0.05
            ),
            "subcategory": self.maybe(self.choice(["Boots"] * 4 + ["Tees"]), 0.05),
            "gender": self.maybe(self.choice(["All", "Kids"])),
            "season": self.maybe(self.choice(["Cold", "Cold", "Warm", "cold"])),
            "fit": self.maybe(self.choice(["Close", "a=b"])),
            "price_usd": self.maybe(self.choice([0.0, 19.95])),
            "description": self.text(),
        }

    def catalog_row(self, product_id):
        return {
            "product_id": product_id,
            "like_cluster": self.maybe(self.skewed("ABCDEFG")),
            **self.attributes(),
        }

    def new_product(self, product_id):
        return {
            "new_product_id": product_id,
            "intended_like_cluster": self.maybe(self.skewed("ABXYZ"), 0.3),
            "analog_constraint_hints": self.maybe(
                ";".join(self.choices(HINTS, k=self.randint(0, 5)))
            ),
            "planned_launch_date": self.maybe(
                date(2025, 11, 1) + timedelta(self.randrange(130))
            ),
            **self.attributes(),
        }

    def embeddings(self):
        def generate_vector():
            return [self.gauss(0, 1) for _ in range(32)]

        base_vector = generate_vector()
        edge_cases = [
            None,
            [],
            [0.0] * 32,
            base_vector[:16],
            base_vector + [1.0],
            [2 * x for x in base_vector],
        ]
        edge_cases += [
            [invalid, *base_vector[1:]]
            for invalid in (None, float("nan"), float("inf"), float("-inf"))
        ]
        return [
            {
                "product_id": product_id,
                "embedding": (
                    self.choice(edge_cases)
                    if self.random() < 0.15
                    else self.choice(
                        [base_vector, generate_vector(), generate_vector()]
                    )
                ),
            }
            for product_id in self.most(OLD_IDS + NEW_IDS + ["gone"])
        ]

    def matches(self):
        query_ids = [*NEW_IDS[:22], "unknown", "S3"]
        pairs = {
            (self.skewed(query_ids), self.skewed([*OLD_IDS, "gone", "N0"])): None
            for _ in range(130)
        }
        return [
            {
                "query_product_id": query_id,
                "matched_product_id": matched_id,
                "ai_similarity": (
                    0.0
                    if query_id == "N1"
                    else self.choice([None, 0.0, -0.125, 0.75, *self.scores(4)])
                ),
            }
            for query_id, matched_id in pairs
        ]

    def scores(self, count):
        return [self.uniform(0.3, 1) for _ in range(count)]

    def features(self, item_id):
        schema = SCHEMAS["scale_features"]
        numeric_features = {
            name: self.maybe(
                (
                    self.uniform(-1, 9)
                    if schema[name].dataType == DOUBLE
                    else self.randint(0, 4)
                ),
                0.03,
            )
            for name in NUMERIC_FEATURES
        }
        attributes = self.attributes()
        return {
            "item_id": item_id,
            **{name: attributes.get(name) for name in TEXT_FEATURES},
            **numeric_features,
            "shelf_share": 0.1,
            "launch_abs_week": self.maybe(self.randint(-1, 56)),
            LABEL: self.maybe(
                self.choice([0, 500, 500, *(self.randint(-20, 900) for _ in range(4))]),
                0.2,
            ),
        }

    def edits(self, catalog):
        edits = []
        for edit_id in range(120):
            original_row = self.skewed(catalog[:40])
            product_id = self.choice([original_row["product_id"]] * 6 + ["added", "N2"])
            is_delete = self.random() < 0.25
            row = {}
            if not is_delete:
                row = self.choice(
                    [
                        original_row,
                        {**original_row, "description": self.text()},
                        self.attributes(),
                    ]
                )
            timestamps = {
                name: datetime(2026, 5, self.randint(1, 9))
                for name in ("edited_at", "received_at")
            }
            edits.append(
                {
                    **row,
                    **timestamps,
                    "edit_id": edit_id,
                    "is_delete": is_delete,
                    "product_id": product_id,
                }
            )
        return edits

    def reports(self):
        item_ids = [*OLD_IDS[:25], "gone"]
        return [
            {
                "report_id": report_id,
                "item_id": self.maybe(self.skewed(item_ids), 0.03),
                "door_id": self.skewed([1, 2, 3]),
                "week_date": self.maybe(
                    date(2024, 11, 20) + timedelta(self.randrange(195)), 0.03
                ),
                "units": self.maybe(self.randint(-4, 12)),
                "on_promo": self.maybe(self.random() < 0.3),
                "out_of_stock": self.maybe(self.random() < 0.15),
                "received_at": datetime(2025, 1, 1)
                + timedelta(hours=self.randrange(9000)),
            }
            for report_id in range(900)
        ]

    def series(self):
        tables = {
            name: []
            for name in (
                "monthly_actuals",
                "monthly_forecasts",
                "period_actuals",
                "period_forecasts",
            )
        }
        for item_id in self.most(OLD_IDS + NEW_IDS[:12]):
            first_month = self.randrange(24)
            first_monday = date(2024, 1, 1) + timedelta(weeks=self.randrange(100))
            for month_offset in range(self.choice([2, 6, 6, 7, 7, 14])):
                if self.random() < 0.02:
                    continue
                base_row = {"item_id": item_id, "title": self.choice(EDGE_CASE_TEXTS)}
                years, months = divmod(first_month + month_offset, 12)
                month_row = {
                    **base_row,
                    "month_start": date(2024 + years, months + 1, 1),
                }
                period_row = {
                    **base_row,
                    "period_start": first_monday
                    + timedelta(
                        month_offset * 13 // 3 * 7 + self.choice([0] * 9 + [2])
                    ),
                    "fiscal_period": self.maybe(self.randint(1, 12)),
                }
                for day_offset in self.sample(
                    range(500), 40 if item_id == "S0" else self.choice([1, 1, 2])
                ):
                    load_metadata = {
                        "loaded_at": datetime(2024, 11, 20) + timedelta(day_offset)
                    }
                    tables["monthly_actuals"].append(
                        {
                            **month_row,
                            **load_metadata,
                            **self.sales("units_actual_month"),
                        }
                    )
                tables["period_actuals"].append(
                    {**period_row, **self.sales("units_actual_period")}
                )
                tables["monthly_forecasts"].append(
                    {**month_row, **self.forecast("monthly_units_p50")}
                )
                tables["period_forecasts"].append(
                    {**period_row, **self.forecast("period_units_p50")}
                )
        return tables

    def sales(self, column):
        weeks = {
            name: self.maybe(self.choice([0, 0, 2]))
            for name in ("promo_weeks", "oos_weeks")
        }
        return {
            column: self.maybe(
                self.choice([0, -7, *(self.randint(1, 200) for _ in range(6))]), 0.02
            ),
            **weeks,
        }

    def forecast(self, column):
        units = self.maybe(
            self.choice([0.0, 100.0, 100.0, self.randrange(1600) / 8]), 0.03
        )
        return {
            column: units,
            "item_type": self.choice(["HIST"] * 30 + ["NEW", "NEW", "hist"]),
        }

    def records(self, tables):
        records = []
        for record_id in range(700):
            feed = self.choice(FEEDS)
            schema, row = file_schema(feed), self.choice(tables[feed])
            fields = [
                "" if row.get(name) is None else str(row[name]) for name in schema.names
            ]
            non_string_indices = [
                index for index, field in enumerate(schema) if field.dataType != TEXT
            ]
            for _ in range(self.choice([0, 0, 0, 1, 1, 2])):
                fields[self.choice(non_string_indices)] = self.choice(BAD_VALUES)
            fields[0] = "" if self.random() < 0.05 else fields[0]
            text = ",".join(
                (
                    '"' + field.replace('"', '""') + '"'
                    if set(field) & set('",\r\n') or self.random() < 0.2
                    else field
                )
                for field in fields
            )
            malformed_texts = [
                None,
                "",
                " ",
                text + ",",
                text + "\n",
                text[: len(text) // 2],
            ]
            malformed_texts += [f'"{text}', f'a"b{text}', f'"a"{text}']
            records.append(
                {
                    "record_id": record_id,
                    "feed": feed.upper() if self.random() < 0.03 else feed,
                    "file_name": f"{feed}.csv",
                    "record_no": self.randint(1, 30),
                    "raw_text": (
                        self.choice(malformed_texts) if self.random() < 0.15 else text
                    ),
                }
            )
        return records
