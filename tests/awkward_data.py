"""Edge-case extracts with nulls, ties, duplicates and boundary values for each rule.

All people, identifiers, commands and malformed lines are synthetic. Values are sampled from
small pools to maximize collisions between rows.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

from tests.helpers import parse_utc

ONE_MICROSECOND = timedelta(microseconds=1)
BASE_TIMESTAMPS = [
    "2025-01-31T23:50",
    "2025-03-09T05:25",
    "2025-04-01T23:55",
    "2025-06-29T23:00",
]
OFFSETS = [
    timedelta(minutes=m)
    for m in (0, 0, 1, 2, 5, 5, 10, 11, 15, 30, 40, 130, 1440, 2881)
]

CUSTOMER_IDS = [-(2**63), -7, 0, 2**63 - 1, *range(1, 90)]
ACCOUNT_IDS = list(range(-1, 80))
FIRST_NAMES = [
    "Ana",
    " Ana ",
    "Anna",
    "ANA",
    "Naa",
    "Änä",
    "A😀a",
    "",
    "\tAna",
    "Bartholomew",
]
AMOUNTS = (
    """0.01 0.02 5.00 5.00 5.01 7.50 9.99 250.00 1000.00 1000.01 2399.99 2400.00 2800.00
    3000.00 3000.00 3000.01 5000.00 9999999999.99 10000000000.00 0.00 -3.00""".split()
)
COUNTRIES = ["USA", "USA", "USA", "usa", " USA", "US", "GBR", "", " "]
MERCHANTS = [
    "Shop",
    "Shop",
    "Shop",
    " shop ",
    "ÉCLAIR",
    "éclair",
    "",
    " ",
    "to x@y.io 123456789",
]
STATUSES = [
    "ACTIVE",
    "ACTIVE",
    "DORMANT",
    "CLOSED",
    "CLOSED",
    "CLOSED",
    "closed",
    "ACTIVE ",
]
ROLES = [
    "data_engineers",
    "compliance_officers",
    "admins",
    "analysts",
    "fraud_investigators",
]
GROUPS = [*ROLES, *(f"team{n}" for n in range(14))]
USERS = [f"u{n}@staff.example" for n in range(12)]
CATALOGS = ["corebank", "corebank", "corebank_dev"]
SCHEMAS = ["silver", "gold"]
TABLES = ["customers", "customer_360", "fraud_alerts"]
COLUMNS = [
    "customer_id",
    "ssn",
    "SSN",
    "email",
    "phone",
    "dob",
    "zip",
    "city",
    "last_name",
]
OBJECTS = [
    *["corebank.silver.customers"] * 4,
    "COREBANK.Gold.customer_360",
    "corebank.gold.fraud_alerts",
    "corebank_dev.gold.customers",
    "other.gold.customers",
    "corebank.gold",
    "corebank..customers",
    "corebank.gold.customers.ssn",
]
COMMAND_FRAGMENTS = [
    *[
        "a@b.co",
        "X.y+z@q-r.example.ORG",
        "@",
        "a@b.c",
        "123456789@x.io",
        ".com",
        "[SSN]",
    ],
    *[
        "+1-555-010-0000",
        "+1-555-010-000",
        "123456789",
        "123-45-6789",
        "1",
        "-",
        "١٢٣٤٥٦٧٨٩",
    ],
    *[" ", " ", " ", "\n", "é", "_"],
]
MALFORMED_FIELDS = {
    0: ["d", " D", "", "HH"],
    1: ["", "-1", "1" * 19, "٣", "1 "],
    3: [
        *["", "2025-02-29 10:00:00", "2024-02-29 10:00:00", "2025-07-01 24:00:00"],
        *[
            "2025-06-30 23:59:60",
            "2025-7-1 10:00:00",
            "2025-07-01T10:00:00",
            "2025-13-01 00:00:00",
        ],
    ],
    4: ["", "5", "5.0", "5.000", "+5.00", ".50", "1" * 14 + ".00", "-0.00", "0005.00"],
    9: ["USA\n", "USA|", ""],
}


class _RandomRowGenerator(random.Random):
    def maybe(self, values, null_rate=0.05):
        return None if self.random() < null_rate else self.choice(values)

    def moment(self):
        jitter = self.choice([0, 0, 0, 0, 1, -1]) * ONE_MICROSECOND
        return parse_utc(self.choice(BASE_TIMESTAMPS)) + self.choice(OFFSETS) + jitter

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def busy_account(self):
        return self.choice(
            [1, 1, 2, self.choice(ACCOUNT_IDS[:12]), self.choice(ACCOUNT_IDS[:60])]
        )

    def customer(self):
        number = self.randrange(70)
        emails = [f"P{number}@Mail.example "] * 12 + [
            "É@x",
            "none",
            "a@b@c",
            "a@",
            "",
            "a b@c",
        ]
        phones = [f"+1-555-010-{number:04d}", f"(555) 010 {number:04d}"] * 4
        ssns = [f"9000000{number:02d}", f"900-00-00{number:02d}"] * 4
        dobs = [
            date(1900, 1, 1),
            date(1989, 12, 31),
            date(1990, 1, 1),
            date(2025, 6, 30),
        ] * 3
        return {
            "customer_id": self.maybe(CUSTOMER_IDS),
            "first_name": self.maybe(FIRST_NAMES),
            "last_name": self.maybe(["Ek", "Ek", "Eck", "Ke ", ""]),
            "email": self.maybe(emails),
            "phone": self.maybe(
                [*phones, "+1-000-000-0000", "12", "", "+1-555-010-0001\n"], 0.3
            ),
            "ssn": self.maybe([*ssns, "000000000", "1234", "", "900000001\n"]),
            "dob": self.maybe([*dobs, date(2025, 7, 1)]),
            "address": self.maybe(
                ["1 Way", " 1 Way", "call +1-555-010-0000", "1234567890"]
            ),
            "city": self.maybe(["Aby", "aby"], 0.2),
            "state": self.maybe(["QA", "QA", ""], 0.2),
            "zip": self.maybe(["00001", "00001", "0001 "], 0.1),
            "country": self.maybe(["USA"]),
            "risk_segment": self.maybe(["low", "medium", "high", "HIGH"], 0.2),
            "created_at": self.maybe(
                [parse_utc("2024-11-03T04:00"), parse_utc("2024-11-03T05:00")], 0.2
            ),
        }

    def account(self):
        return {
            "account_id": self.maybe(ACCOUNT_IDS),
            "customer_id": self.maybe([*CUSTOMER_IDS[:50], 404]),
            "account_type": self.maybe(["CHECKING", "LOAN"]),
            "open_date": self.maybe([date(2020, 2, 29), date(2021, 1, 1)]),
            "status": self.maybe(STATUSES),
            "branch_country": self.maybe(["USA"], 0.4),
        }

    def transaction(self):
        return {
            "transaction_id": self.maybe(range(900), 0.02),
            "account_id": self.maybe([self.busy_account()] * 30 + [404], 0.02),
            "txn_timestamp": self.maybe([self.moment()], 0.02),
            "amount": self.maybe([Decimal(amount) for amount in AMOUNTS], 0.02),
            "currency": self.maybe(["USD", "USD", "USD", ""], 0.02),
            "merchant": self.maybe(MERCHANTS, 0.1),
            "txn_type": self.maybe(["PURCHASE", "TRANSFER"], 0.1),
            "channel": self.maybe(["POS", "ATM", "pos", "WIRE"], 0.1),
            "country": self.maybe(COUNTRIES, 0.15),
        }

    def resent(self, row, other):
        """Return a copy of `row` with one random non-key column taken from `other`."""
        column = self.choice(list(row)[1:])
        return row | {column: other[column]}

    def detail_line(self):
        row = self.transaction()
        row["txn_timestamp"] = f"{self.moment():%Y-%m-%d %H:%M:%S}"
        fields = ["D", *("" if value is None else str(value) for value in row.values())]
        if self.random() < 0.3:
            position = self.choice(list(MALFORMED_FIELDS))
            fields[position] = self.choice(MALFORMED_FIELDS[position])
        return "|".join(fields)

    def feed(self):
        valid_line = "D|1|1|2025-07-02 00:00:00|-1.50|USD||||"
        files = {
            "balanced": [
                "H|x",
                valid_line,
                valid_line,
                "T|9|9.00",
                "T|002|-3.00",
                "T|2|3",
            ],
            "Balanced": ["H", "T|0|0.00"],
            "sent again": ["H|y", valid_line, valid_line],
            "blank line": [valid_line, "", "T|1|-1.50"],
            "cut": ["T", valid_line, "T|1|-1.50\n"],
            "long": [
                *(self.detail_line() for _ in range(400)),
                f"T|{'9' * 18}|{'9' * 18}.99",
            ],
        }
        lines = [(name, line) for name, lines in files.items() for line in lines]
        return [
            {
                "line_id": n,
                "file_name": name,
                "received_at": parse_utc("2025-07-02"),
                "raw_line": line,
            }
            for n, (name, line) in enumerate(lines)
        ]

    def account_change(self, change_id):
        op = self.choice("UUUUUIDDd")
        row = self.account() | {"customer_id": self.maybe([1, 1, 1, 2, 3, 404])}
        if self.random() < 0.5:
            row |= {
                "account_type": "LOAN",
                "open_date": date(2021, 1, 1),
                "status": "ACTIVE",
            }
        header = {"change_id": change_id, "op": op, "changed_at": self.moment()}
        has_payload = op != "D" or self.random() < 0.2
        return (
            (row if has_payload else {}) | header | {"account_id": self.busy_account()}
        )

    def audit_event(self, event_id):
        command = "".join(self.choices(COMMAND_FRAGMENTS, k=self.randrange(9)))
        request_params = {
            "full_name_arg": self.maybe(OBJECTS),
            "principal": self.maybe(["analysts", "analysts", "Analysts"]),
            "privilege": self.maybe(["SELECT"]),
            "command_text": self.maybe([command], 0.5),
        }
        user = self.maybe(
            [USERS[0], USERS[0].upper(), self.choice(USERS), "left@staff.example"]
        )
        return {
            "event_id": event_id,
            "event_time": self.moment(),
            "service_name": self.choice(["unityCatalog"] * 9 + ["unitycatalog"]),
            "action_name": self.choice(
                ["getTable"] * 3 + ["grantPrivilege", "revokePrivilege"]
            ),
            "user_identity": self.maybe([{"email": user}]),
            "request_params": self.maybe([request_params] * 9 + [{}]),
            "response": self.maybe(
                [{"status_code": self.maybe([200, 200, 200, 403, 403, 500])}]
            ),
        }

    def lineage_record(self, record_id):
        names = [
            *sorted(set(OBJECTS)),
            *(f"mart.s.t{n}" for n in range(40)),
            "mart.s.É",
        ]
        idx = self.randrange(len(names))
        source = names[idx]
        target = names[max(0, min(idx + self.randint(-1, 3), len(names) - 1))]
        catalog = self.maybe(["corebank", "corebank", "COREBANK"])
        if self.random() < 0.4:
            source = self.choice(OBJECTS)
            target = "sandbox.me.copy"
            catalog = "sandbox"
        return {
            "record_id": record_id,
            "event_time": self.moment(),
            "source_table_full_name": self.maybe([source]),
            "source_type": self.maybe(["TABLE"]),
            "target_table_full_name": self.maybe([target]),
            "target_type": self.maybe(["TABLE"]),
            "target_table_catalog": catalog,
            "created_by": self.maybe([USERS[0], USERS[0].upper(), USERS[1]]),
        }

    def columns(self):
        names = product(sorted(set(CATALOGS)), SCHEMAS, TABLES, COLUMNS)
        return [
            dict(
                zip(["catalog_name", "schema_name", "table_name", "column_name"], name)
            )
            | {
                "ordinal_position": 1,
                "data_type": "STRING",
                "mask_name": self.maybe(["m"], 0.5),
            }
            for name in names
            if self.random() < 0.8
        ]

    def column_flow(self, record_id):
        record = {"record_id": record_id, "event_time": self.moment()}
        for side in ("source", "target"):
            tables = [".".join(name) for name in product(CATALOGS, SCHEMAS, TABLES[:2])]
            record[f"{side}_table_full_name"] = self.maybe(tables)
            record[f"{side}_column_name"] = self.maybe(COLUMNS)
        return record

    def tag(self):
        return {
            "catalog_name": self.choice(CATALOGS),
            "schema_name": self.maybe(SCHEMAS, 0.2),
            "table_name": self.maybe(TABLES, 0.3),
            "column_name": self.maybe(COLUMNS, 0.3),
            "tag_name": self.choice(
                ["pii_category"] * 2 + ["sensitivity", "layer", "domain"]
            ),
            "tag_value": self.maybe(
                ["ssn", "EMAIL", "Phone", "", "gold", "confidential"], 0.15
            ),
        }

    def grant(self):
        privileges = [
            "USE CATALOG",
            "USE SCHEMA",
            "SELECT",
            "SELECT",
            "MODIFY",
            "ALL PRIVILEGES",
        ]
        return {
            "grantee": self.choice(
                [*GROUPS, *USERS, USERS[1].upper(), "left@staff.example"]
            ),
            "privilege_type": self.choice(privileges),
            "table_catalog": self.choice(CATALOGS),
            "table_schema": self.maybe(SCHEMAS, 0.25),
            "table_name": self.maybe(TABLES, 0.5),
        }

    def membership(self):
        kind = self.choice(["USER", "USER", "GROUP", "GROUP", "user"])
        member = self.choice(GROUPS if kind == "GROUP" else [*USERS, "admins"])
        return {
            "group_name": self.choice(GROUPS),
            "member_name": member,
            "member_type": kind,
        }


def _deduplicate_by(num_key_columns, rows):
    return list({tuple(row.values())[:num_key_columns]: row for row in rows}.values())


def generate_edge_case_extracts(seed):
    """Generate all extracts as lists of dicts, enforcing only the real extracts' guarantees."""
    generator = _RandomRowGenerator(seed)

    def generate_versions(make_row, count):
        rows = [make_row() for _ in range(count)]
        return generator.with_repeats(
            rows + [generator.resent(row, make_row()) for row in rows[::4]]
        )

    return {
        "customers_raw": generate_versions(generator.customer, 200),
        "accounts_raw": generate_versions(generator.account, 160),
        "transactions_raw": generate_versions(generator.transaction, 900),
        "transaction_feed": generator.feed(),
        "account_changes": generator.with_repeats(
            [generator.account_change(n) for n in range(300)]
        ),
        "fraud_labels": [
            {
                "transaction_id": n,
                "is_fraud": generator.random() < 0.3,
                "decided_at": generator.moment(),
            }
            for n in range(0, 1000, 3)
        ],
        "audit_log": generator.with_repeats(
            [generator.audit_event(n) for n in range(900)]
        ),
        "table_lineage": [generator.lineage_record(n) for n in range(220)],
        "catalog_columns": generator.columns(),
        "catalog_tags": _deduplicate_by(5, (generator.tag() for _ in range(350))),
        "catalog_grants": _deduplicate_by(5, (generator.grant() for _ in range(130))),
        "group_members": _deduplicate_by(
            2, (generator.membership() for _ in range(45))
        ),
        "column_lineage": [generator.column_flow(n) for n in range(130)],
    }
