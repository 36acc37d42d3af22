"""Small input extracts and the expected output of each job. All data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

from tests.helpers import account, customer, transaction, parse_utc

MAY = parse_utc("2025-05-01")
JUNE = parse_utc("2025-06-01")
HIGH = "High value transaction"
ELEVATED = "Elevated foreign transaction"


class Case(NamedTuple):
    """A test case: the `expected` values of `columns` after filtering the result by `where`."""

    columns: str
    expected: list[tuple]
    where: str
    extracts: dict[str, list[dict]]


CASES = {}


def register_case(job, columns, *expected, where="true", **extracts):
    CASES[job] = Case(columns, list(expected), where, extracts)


def at_minute(minute):
    return JUNE + timedelta(minutes=minute)


def rows(names, *values):
    return [dict(zip(names.split(), row)) for row in values]


def make_transactions(names, *values):
    """Build transactions with sequential IDs starting at 1, defaulting to account 10."""
    overrides = (
        row | {"amount": Decimal(row.get("amount", 10))} for row in rows(names, *values)
    )
    return [
        transaction(txn_id, 10) | row for txn_id, row in enumerate(overrides, start=1)
    ]


def columns(*values):
    return rows("catalog_name schema_name table_name column_name mask_name", *values)


def make_tags(*values):
    return rows(
        "tag_name tag_value catalog_name schema_name table_name column_name", *values
    )


def make_grants(*values):
    return rows("grantee privilege_type table_catalog table_schema table_name", *values)


def make_memberships(*values):
    return rows("group_name member_name member_type", *values)


def make_lineage(*values):
    names = (
        "event_time source_table_full_name target_table_full_name target_table_catalog"
    )
    return [
        row | {"record_id": n}
        for n, row in enumerate(rows(f"{names} created_by", *values))
    ]


def feed(**files):
    lines = [
        (name, line, parse_utc("2025-07-02")) for name in files for line in files[name]
    ]
    numbered_lines = ((line_id, *line) for line_id, line in enumerate(lines))
    return rows("line_id file_name raw_line received_at", *numbered_lines)


def make_account_changes(*values):
    """Build change records for account 10 with sequential IDs starting at 1."""
    numbered_rows = enumerate(
        rows("changed_at op status customer_id", *values), start=1
    )
    return [
        account(10, 1, change_id=change_id) | row for change_id, row in numbered_rows
    ]


def make_audit_event(
    event_id, event_time, user, table="c.s.t", status=200, action="getTable", **params
):
    return {
        "event_id": event_id,
        "event_time": event_time,
        "service_name": "unityCatalog",
        "action_name": action,
        "user_identity": {"email": user},
        "request_params": {"full_name_arg": table, **params},
        "response": {"status_code": status},
    }


TWO_CUSTOMERS = {
    "customers_raw": [customer(1), customer(2, risk_segment="high")],
    "accounts_raw": [account(10, 1), account(20, 2)],
}
PII_COLUMN_TAGS = make_tags(
    *(("pii_category", name, "c", "s", "t", name) for name in ("ssn", "email"))
)

# Bronze, silver and gold

register_case(
    "bronze_ingest",
    "column_name ordinal_position row_count null_count",
    ("account_id", 1, 3, 1),
    ("branch_country", 6, 3, 2),
    where="null_count > 0",
    accounts_raw=[account(None, 1, branch_country=""), account(10, 1), account(10, 1)],
)
register_case(
    "silver_customers",
    "customer_id first_name email",
    (1, "Bo", "bo@mail.example"),
    customers_raw=[
        customer(1, created_at=MAY),
        customer(1, created_at=JUNE, first_name=" Bo ", email=" BO@mail.example"),
        customer(2, created_at=MAY),
        customer(2, created_at=JUNE, dob=date(2025, 7, 1)),
    ],
)
register_case(
    "monthly_transaction_summary",
    "txn_month txn_count total_amount avg_amount flagged_txn_count",
    (MAY, 1, 4000, 4000, 1),
    (JUNE, 2, Decimal("0.03"), Decimal("0.02"), 0),
    **TWO_CUSTOMERS,
    transactions_raw=make_transactions(
        "amount txn_timestamp", (4000, at_minute(-1)), ("0.01",), ("0.02",)
    ),
)

# Data quality

register_case(
    "silver_quarantine",
    "table_name row_key reasons",
    *[("customers", None, "null_customer_id")] * 2,
    ("accounts", 10, "chk_accounts_status,null_customer_id"),
    ("transactions", 1, "amount_overflow"),
    customers_raw=[customer(None), customer(None), customer(1, ssn=None), customer(1)],
    accounts_raw=[account(10, None, status="closed")],
    transactions_raw=make_transactions("amount", (10**10,), (10**10 - 1,)),
)
register_case(
    "constraint_gate",
    "constraint_name violation_count blocks_load",
    ("chk_transactions_amount", 1, True),
    ("pk_transactions", 1, False),
    ("fk_transactions_account", 2, False),
    where="violation_count > 0",
    **TWO_CUSTOMERS,
    transactions_raw=[
        transaction(1, 99),
        transaction(1, 99),
        transaction(2, 10, "0.00"),
    ],
)
register_case(
    "duplicate_keys",
    "key_value row_count version_count differing_columns",
    (10, 2, 1, ""),
    (20, 3, 2, "customer_id,status"),
    accounts_raw=[account(10, 1), account(20, 1), account(None, 1)] * 2
    + [account(20, 2, status=None)],
)
register_case(
    "orphan_records",
    "child_table missing_key orphan_count amount_total cause",
    ("accounts", 2, 1, None, "rejected"),
    ("transactions", 30, 1, 10, "rejected"),
    ("transactions", 99, 2, 20, "absent"),
    customers_raw=[customer(1), customer(2, ssn=None)],
    accounts_raw=[account(10, 1), account(20, 2), account(30, 1, status="FROZEN")],
    transactions_raw=make_transactions("account_id", (20,), (30,), (99,), (99,)),
)
register_case(
    "layer_reconciliation",
    "fate row_count amount_total",
    *[("complete", 2, 3), ("no_customer", 1, 4), ("no_account", 1, 5)],
    *[("rejected", 1, -6), ("null_key", 1, 7)],
    customers_raw=[customer(1)],
    accounts_raw=TWO_CUSTOMERS["accounts_raw"],
    transactions_raw=make_transactions(
        "amount account_id transaction_id",
        (1,),
        (2,),
        (4, 20),
        (5, 99),
        (-6, 99),
        (7, 99, None),
    ),
)
register_case(
    "column_profile",
    "row_count null_count distinct_count top_value_count padded_count max_length",
    (5, 1, 3, 2, 1, 3),
    where="column_name = 'merchant'",
    transactions_raw=make_transactions(
        "merchant", ("é",), ("é",), (" é ",), ("",), (None,)
    ),
)
register_case(
    "pii_format_checks",
    "customer_id field_name value_length mask_reveals_all",
    *[(2, "ssn", 4, True), (2, "email", 5, False), (2, "zip", 0, False)],
    customers_raw=[
        customer(1),
        customer(2, ssn="1234", email="a@b@c", phone=None, zip=""),
    ],
)
register_case(
    "dq_daily_trend",
    "txn_date row_count invalid_count duplicate_count flagged_pct volume_ratio",
    (date(2025, 6, 1), 3, 1, 1, 50, None),
    *[(date(2025, 6, day), 0, 0, 0, None, None) for day in range(2, 8)],
    (date(2025, 6, 8), 1, 0, 0, 0, 2.3333),
    transactions_raw=[
        transaction(1, 10, amount) for amount in ("0.00", "5.00", "4000.00")
    ]
    + [transaction(2, 10, at="2025-06-08")],
)
register_case(
    "transaction_drift",
    "feature txn_month category_count psi",
    # The two channel proportions swap between 1/3 and 2/3, so the PSI is 2/3 * ln 2.
    *[("channel", JUNE, 2, 0.4621), ("txn_type", JUNE, 1, 0), ("country", JUNE, 1, 0)],
    transactions_raw=make_transactions(
        "channel txn_timestamp", ("POS", MAY), ("ATM", JUNE)
    ),
)

# Feeds and merges

register_case(
    "feed_control_totals",
    "file_name detail_count malformed_count amount_total status",
    *[
        ("a", 2, 0, 3, "BALANCED"),
        ("b", 1, 1, 5, "MISMATCH"),
        ("c", 0, 0, 0, "NO_TRAILER"),
    ],
    transaction_feed=feed(
        a=["D|1|||5.00|||||", "D|2|||-2.00|||||", "T|9|9.00", "T|2|3.00"],
        b=["D|1|||5.00|||||", "damaged on purpose", "T|1|5.00"],
        c=["H|x|y"],
    ),
)
register_case(
    "feed_resent_files",
    "file_name original_file_name record_count",
    ("b", "a", 2),
    transaction_feed=feed(
        a=["H|1", "D|1", "D|2"], b=["D|2", "D|1"], c=["D|1", "D|2", "D|2"]
    ),
)
CORRECTIONS = {
    **TWO_CUSTOMERS,
    "transactions_raw": make_transactions("amount", (4000,), (4000,), (10,), (4000,)),
    "transaction_feed": feed(
        f=[
            f"D|{txn_id}|{account_id}|2025-06-02 00:00:00|{amount}.00|USD||||USA"
            for txn_id, account_id, amount in [
                (1, 10, 40),
                (2, 20, 4000),
                (3, 10, 5000),
            ]
        ]
    ),
}
register_case(
    "fraud_alerts_diff",
    "transaction_id change_type old_customer_id new_customer_id",
    *[(1, "withdrawn", 1, None), (2, "changed", 1, 2), (3, "new", None, 1)],
    **CORRECTIONS,
)
register_case(
    "fraud_alerts_refresh",
    "transaction_id account_id customer_id amount",
    *[(2, 20, 2, 4000), (3, 10, 2, 5000), (4, 10, 2, 4000)],
    **CORRECTIONS,
    account_changes=make_account_changes((JUNE, "U", "ACTIVE", 2)),
)
ACCOUNT_LIFECYCLE = make_account_changes(
    (at_minute(1), "I", "ACTIVE"),
    (at_minute(2), "U", "ACTIVE"),
    (at_minute(3), "U", "DORMANT"),
    (at_minute(3), "U", "CLOSED"),
    (at_minute(4), "U", "FROZEN"),
    (at_minute(5), "D"),
    (at_minute(6), "I", "ACTIVE"),
)
register_case(
    "account_history",
    "change_id status valid_from valid_to is_current",
    (1, "ACTIVE", at_minute(1), at_minute(3), False),
    (4, "CLOSED", at_minute(3), at_minute(5), False),
    (7, "ACTIVE", at_minute(6), None, True),
    account_changes=ACCOUNT_LIFECYCLE,
)
register_case(
    "inactive_account_transactions",
    "txn_timestamp status_at_time change_id",
    *[
        (at_minute(0), "DORMANT", None),
        (at_minute(3), "CLOSED", 4),
        (at_minute(4), "CLOSED", 4),
    ],
    (at_minute(5), "DELETED", 6),
    accounts_raw=[account(10, 1, status="DORMANT")],
    account_changes=ACCOUNT_LIFECYCLE,
    transactions_raw=make_transactions(
        "txn_timestamp", *((at_minute(n),) for n in range(7))
    ),
)

# Governance

register_case(
    "governed_aggregate_read",
    "role masked_email customer_count distinct_ssn_count total_txn_amount",
    ("analysts", "***@mail.example", 2, 1, 4010),
    ("fraud_investigators", "***@mail.example", 1, 1, 4000),
    customers_raw=[customer(1), customer(2, ssn="911111234")],
    accounts_raw=TWO_CUSTOMERS["accounts_raw"],
    transactions_raw=make_transactions("amount account_id", (4000, 10), (10, 20)),
)
register_case(
    "classification_tags_apply",
    "column_name tag_name tag_value outcome",
    ("SSN", "pii_category", "ssn", "inserted"),
    ("SSN", "sensitivity", "restricted", "updated"),
    ("zip", "sensitivity", "low", "unchanged"),
    where="column_name IS NOT NULL",
    catalog_columns=columns(("corebank", "s", "t", "SSN"), ("other", "s", "t", "ssn")),
    catalog_tags=make_tags(
        *(("sensitivity", "low", "corebank", "s", "t", c) for c in ("SSN", "zip"))
    ),
)
register_case(
    "role_grants_apply",
    "privilege_type table_name outcome",
    *[("USE CATALOG", None, "confirmed"), ("USE SCHEMA", None, "added")],
    *[
        ("SELECT", "customer_360", "added"),
        ("SELECT", "monthly_transaction_summary", "added"),
    ],
    *[("SELECT", "fraud_alerts", "extra"), ("MODIFY", None, "unmanaged")],
    where="grantee = 'analysts'",
    catalog_grants=make_grants(
        ("analysts", "USE CATALOG", "corebank"),
        ("analysts", "SELECT", "corebank", "gold", "fraud_alerts"),
        ("analysts", "MODIFY", "other"),
    ),
)
register_case(
    "column_tags_report",
    "column_name tag_name tag_value",
    ("a", "x", None),
    catalog_tags=[
        *PII_COLUMN_TAGS,
        *make_tags(("x", None, "corebank", "s", "t", "a"), ("y", "", "corebank")),
    ],
)
register_case(
    "privileges_report",
    "grantee privilege_type table_schema table_name",
    ("ana", "ALL PRIVILEGES", "gold", None),
    catalog_grants=make_grants(
        ("ana", "ALL PRIVILEGES", "corebank", "gold"), ("bo", "SELECT", "c")
    ),
)
register_case(
    "effective_access",
    "grantee table_name privilege granted_on grant_count",
    *[("ana", "t", "MODIFY", "table", 1), ("ana", "t", "SELECT", "table", 2)],
    *[("ana", "u", "SELECT", "catalog", 1), ("bo", "u", "MODIFY", "schema", 1)],
    catalog_columns=columns(
        ("c", "s", "t", "a"), ("c", "s", "t", "b"), ("c", "z", "u", "a")
    ),
    catalog_grants=make_grants(
        ("ana", "SELECT", "c"),
        ("ana", "ALL PRIVILEGES", "c", "s", "t"),
        ("bo", "USE SCHEMA", "c", "s"),
        ("bo", "MODIFY", "c", "z"),
    ),
)
register_case(
    "inherited_tags",
    "column_name tag_name tag_value set_on",
    *[("a", "level", None, "column"), ("b", "level", "internal", "schema")],
    *[("d", "level", "open", "catalog"), ("d", "owner", "risk", "table")],
    catalog_columns=columns(
        ("c", "s", "t", "a"), ("c", "s", "t", "b"), ("c", "z", "t", "d")
    ),
    catalog_tags=make_tags(
        ("level", "open", "c"),
        ("level", "internal", "c", "s"),
        ("level", None, "c", "s", "t", "a"),
        ("owner", "risk", "c", "z", "t"),
    ),
)
register_case(
    "unprotected_pii_columns",
    "column_name lacks_category lacks_sensitivity lacks_mask",
    *[("email", False, True, False), ("DOB", True, True, True)],
    catalog_columns=columns(
        *(
            ("c", "s", "t", *column)
            for column in [("ssn", "m"), ("email", "m"), ("DOB",), ("a",)]
        )
    ),
    catalog_tags=[
        *PII_COLUMN_TAGS,
        *make_tags(("sensitivity", "high", "c", "s", "t", "ssn")),
    ],
)
register_case(
    "tag_driven_masking",
    "customer_id last_name ssn phone dob",
    (1, None, "XXX-XX-1234", "+1-555-010-0199", None),
    customers_raw=[customer(1)],
    catalog_tags=make_tags(
        *(
            ("pii_category", value, "corebank", "silver", "customers", column)
            for column, value in {
                "ssn": "SSN",
                "dob": "ssn",
                "last_name": "name",
            }.items()
        )
    ),
)
GROUP_MEMBERSHIPS = make_memberships(
    *((role, "ana", "USER") for role in ("analysts", "fraud_investigators", "team")),
    *[
        ("admins", "team", "GROUP"),
        ("team", "admins", "GROUP"),
        ("shell", "nobody", "GROUP"),
    ],
    *[("analysts", "bo", "USER"), ("admins", "cy", "USER")],
)
register_case(
    "group_membership_closure",
    "user_email group_name hop_count",
    *[("ana", "analysts", 1), ("ana", "fraud_investigators", 1), ("ana", "team", 1)],
    *[
        ("ana", "admins", 2),
        ("bo", "analysts", 1),
        ("cy", "admins", 1),
        ("cy", "team", 2),
    ],
    group_members=GROUP_MEMBERSHIPS,
)
register_case(
    "conflicting_roles",
    "user_email masked_roles clear_roles clear_hop_count",
    ("ana", "analysts,fraud_investigators", "admins", 2),
    group_members=GROUP_MEMBERSHIPS,
)
register_case(
    "user_visibility",
    "user_email can_read sees_clear_pii row_filtered visible_rows",
    *[
        ("ana", True, True, True, 1),
        ("bo", True, False, False, 2),
        ("cy", False, True, False, 0),
    ],
    **TWO_CUSTOMERS,
    transactions_raw=make_transactions("amount", (4000,)),
    group_members=GROUP_MEMBERSHIPS,
    catalog_grants=make_grants(
        ("analysts", "ALL PRIVILEGES", "corebank"), ("cy", "SELECT", "corebank")
    ),
)
register_case(
    "role_access_matrix",
    "role can_read should_read clear_pii_count",
    *[("admins", True, False, 1), ("analysts", False, False, 0)],
    *[(role, False, True, 0) for role in ("data_engineers", "compliance_officers")],
    ("fraud_investigators", False, True, 0),
    group_members=GROUP_MEMBERSHIPS,
    catalog_columns=columns(("corebank", "gold", "fraud_alerts", "ssn", "m")),
    catalog_tags=make_tags(
        ("pii_category", "ssn", "corebank", "gold", "fraud_alerts", "ssn")
    ),
    catalog_grants=make_grants(("team", "ALL PRIVILEGES", "corebank")),
)
register_case(
    "dangling_grants",
    "grantee lacks_holder lacks_object",
    *[("ana", False, True), ("leaver", True, True), ("shell", True, False)],
    group_members=GROUP_MEMBERSHIPS,
    catalog_columns=columns(("c", "s", "t", "a")),
    catalog_grants=make_grants(
        ("team", "SELECT", "c", "s", "t"),
        ("shell", "SELECT", "c"),
        ("ana", "SELECT", "c", "s", "dropped"),
        ("leaver", "SELECT", "gone"),
    ),
)

# Privacy

register_case(
    "pii_discovery_scan",
    "column_name kind value_count match_count is_tagged",
    *[("merchant", "ssn", 3, 2, False), ("merchant", "email", 3, 1, False)],
    where="match_count > 0",
    transactions_raw=make_transactions(
        "merchant",
        ("900001234 900-00-1234",),
        ("900001234@x.example",),
        ("9000012345",),
        (None,),
    ),
)
register_case(
    "audit_text_redaction",
    "redacted_text email_count phone_count ssn_count",
    ("[EMAIL]\n[PHONE] [SSN]", 1, 1, 1),
    audit_log=[make_audit_event(2, JUNE, "ana")]
    + [
        make_audit_event(
            1,
            JUNE,
            "ana",
            command_text="900001234@x.example\n+1-555-010-0199 900001234",
        )
    ]
    * 2,
)
register_case(
    "reidentification_risk",
    "birth_decade city customer_count state_customer_count safe_level",
    *[
        (1990, "a", 5, 6, "city"),
        (1990, None, 1, 6, "state"),
        (1980, "a", 1, 1, "none"),
    ],
    customers_raw=[customer(customer_id, city="a") for customer_id in range(5)]
    + [customer(5), customer(6, city="a", dob=date(1989, 12, 31))],
)

# Audit

register_case(
    "audit_recent",
    "event_time",
    *[(at_minute(n),) for n in range(1, 101)],
    audit_log=[
        make_audit_event(n, at_minute(n), "ana", "corebank_dev") for n in range(101)
    ]
    + [make_audit_event(200, at_minute(200), "ana", "COREBANK")],
)
register_case(
    "audit_sessions",
    "session_start session_end event_count object_count denied_count",
    *[(at_minute(0), at_minute(30), 2, 1, 1), (at_minute(61), at_minute(61), 1, 0, 0)],
    audit_log=[make_audit_event(1, at_minute(0), "ana")] * 2
    + [
        make_audit_event(2, at_minute(30), "ANA", "C.S.T", 403),
        make_audit_event(3, at_minute(61), "ana", None),
    ],
)
register_case(
    "pii_access_report",
    "user_email access_month read_count denied_count",
    *[("ana", JUNE, 1, 1), (None, MAY, 1, 0)],
    catalog_tags=PII_COLUMN_TAGS,
    audit_log=[
        make_audit_event(status, JUNE, "ana", status=status)
        for status in (200, 403, 500)
    ]
    + [
        make_audit_event(1, at_minute(-1), None),
        make_audit_event(2, JUNE, "ana", "c.s.other"),
    ],
)
READ_EVENTS = [
    *[make_audit_event(1, parse_utc("2025-04-02"), "ana", "c.s.x")] * 2,
    make_audit_event(2, parse_utc("2025-01-10"), "ana", "c.s.x"),
    make_audit_event(3, parse_utc("2025-04-01"), "bo", "c.s.y"),
    make_audit_event(4, JUNE, "bo", "c.s.z", 403),
]
register_case(
    "table_usage",
    "table_full_name read_count reader_count usage_status",
    *[
        ("c.s.x", 2, 1, "read"),
        ("c.s.y", 1, 1, "written_only"),
        ("c.s.z", 0, 0, "idle"),
    ],
    catalog_columns=columns(*(("c", "s", table, "a") for table in "xyz")),
    audit_log=READ_EVENTS,
    table_lineage=make_lineage((parse_utc("2025-04-02"), "c.s.z", "c.s.y")),
)
register_case(
    "unused_grants",
    "grantee last_used_at",
    *[("bo", parse_utc("2025-04-01")), ("cy", None)],
    group_members=GROUP_MEMBERSHIPS,
    audit_log=READ_EVENTS,
    catalog_grants=make_grants(
        *((grantee, "SELECT", "c") for grantee in ("admins", "bo", "cy"))
    ),
)
register_case(
    "reads_without_grant",
    "user_email table_full_name read_count known_user",
    *[("bo", "c.s.y", 1, True), ("leaver", "c.s.t", 1, False)],
    group_members=GROUP_MEMBERSHIPS,
    audit_log=[*READ_EVENTS, make_audit_event(5, JUNE, "leaver")],
    catalog_grants=make_grants(("admins", "SELECT", "c", "s"), ("bo", "MODIFY", "c")),
)
register_case(
    "grant_history",
    "granted_by revoked_by",
    *[("user1", "user3"), ("user4", None)],
    audit_log=[
        make_audit_event(
            n,
            JUNE,
            f"user{n}",
            action=f"{verb}Privilege",
            principal="ana",
            privilege="SELECT",
        )
        for n, verb in enumerate(["revoke", "grant", "grant", "revoke", "grant"])
    ],
)

# Lineage

CYCLIC_LINEAGE = make_lineage(
    *((JUNE, *edge) for edge in ["ab", "bc", "cb", "cd", "ad"])
)
register_case(
    "lineage_recent",
    "event_time",
    *[(at_minute(n),) for n in range(1, 201)],
    table_lineage=make_lineage(
        *((at_minute(n), None, "b", "corebank") for n in range(201)), (at_minute(300),)
    ),
)
register_case(
    "lineage_impact",
    "upstream_table downstream_table hop_count",
    *[(*pair, 1) for pair in ["ab", "ad", "bc", "cb", "cd"]],
    *[("a", "c", 2), ("b", "d", 2)],
    table_lineage=CYCLIC_LINEAGE,
)
register_case(
    "lineage_build_order",
    "table_full_name unit_name unit_size build_level",
    *[("a", "a", 1, 0), ("b", "b", 2, 1), ("c", "b", 2, 1), ("d", "d", 1, 2)],
    table_lineage=CYCLIC_LINEAGE,
)
register_case(
    "stale_downstream_tables",
    "table_full_name newer_source_count newest_source",
    ("b", 1, "a"),
    table_lineage=make_lineage(
        (JUNE, "a", "b"), (at_minute(1), None, "a"), (JUNE, "b", "c")
    ),
)
register_case(
    "pii_propagation",
    "table_full_name pii_source_count nearest_source hop_count is_tagged",
    *[("c.s.u", 1, "c.s.t", 1, True), ("x", 2, "c.s.u", 1, False)],
    catalog_tags=[
        *PII_COLUMN_TAGS,
        *make_tags(("pii_category", "ssn", "c", "s", "u", "ssn")),
    ],
    table_lineage=make_lineage(
        (JUNE, "c.s.t", "c.s.u"), (JUNE, "c.s.u", "x"), (JUNE, "x", "c.s.u")
    ),
)
register_case(
    "column_lineage_masking_gaps",
    "column_name lost_mask source_column hop_count gap",
    *[("x", "m", "a", 1, "uncatalogued"), ("x", "n", "z", 2, "uncatalogued")],
    *[("y", "m", "a", 2, "unmasked"), ("y", "n", "z", 3, "unmasked")],
    *[("z", "m", "a", 3, "other_mask"), ("a", "n", "z", 1, "other_mask")],
    catalog_columns=columns(
        *(("c", "s", "t", *column) for column in ["am", "bm", "y", "zn"])
    ),
    column_lineage=rows(
        "source_column_name target_column_name source_table_full_name target_table_full_name",
        *((*edge, "c.s.t", "c.s.t") for edge in ["ax", "bx", "xy", "yz", "za"]),
    ),
)

# Fraud

register_case(
    "fraud_rule_reasons",
    "verdict txn_count total_amount txn_pct",
    *[
        ("Not flagged", 2, 4000, 50),
        (ELEVATED, 1, 1001, 25),
        ("Undecided", 1, 3000, 25),
    ],
    transactions_raw=make_transactions(
        "amount country", (3000,), (1000, "X"), (1001, "usa"), (3000, None)
    ),
)
register_case(
    "fraud_threshold_sweep",
    "high_limit flagged_count alert_precision fraud_recall",
    *[(2000, 3, 0.5, 1), (3000, 2, 1, 1), (4000, 1, None, 0), (5000, 0, None, 0)],
    where="foreign_limit = 250",
    transactions_raw=make_transactions("amount", (3000,), (4000,), (5000,)),
    fraud_labels=rows("transaction_id is_fraud", (1, False), (2, True), (9, True)),
)
register_case(
    "merchant_risk_ranking",
    "merchant risk_rank txn_count flagged_count",
    *[("z", 1, 3, 2), ("b", 2, 1, 1), ("a", 3, 1, 1)],
    transactions_raw=make_transactions(
        "merchant amount",
        ("z", 4000),
        (" Z ", 4000),
        ("z",),
        ("a", 4000),
        ("b", 9000),
        ("c",),
    ),
)
register_case(
    "investigator_queue",
    "queue_position customer_id masked_phone alert_amount top_reason",
    *[(1, 2, "XXX-XXX-0199", 4000, HIGH), (2, 1, "XXX-XXX-0199", 11000, ELEVATED)],
    **TWO_CUSTOMERS,
    transactions_raw=make_transactions(
        "amount account_id country", (9000,), (2000, 10, "X"), (4000, 20)
    ),
)
register_case(
    "transaction_velocity",
    "transaction_id window_count window_amount",
    *[(4, 5, 50), (5, 5, 50)],
    transactions_raw=make_transactions(
        "txn_timestamp", *((at_minute(n),) for n in (-5, -4, 0, 5, 5, 7))
    ),
)
register_case(
    "split_payments",
    "customer_id txn_count account_count total_amount",
    (1, 3, 2, 7900),
    accounts_raw=[account(10, 1), account(11, 1)],
    transactions_raw=make_transactions(
        "amount txn_timestamp account_id",
        *[
            (2400, JUNE),
            (2399, JUNE),
            (3000, at_minute(1440), 11),
            (2500, at_minute(2880)),
        ],
        (2500, at_minute(4321)),
    ),
)
register_case(
    "country_hops",
    "transaction_id country previous_transaction_id previous_country",
    (3, "GBR", 1, "USA"),
    transactions_raw=make_transactions(
        "txn_timestamp channel country",
        *[(at_minute(0), "POS", " usa"), (at_minute(1), "ONLINE", "JPN")],
        *[(at_minute(120), "ATM", "GBR"), (at_minute(241), "POS", "USA")],
    ),
)
register_case(
    "duplicate_charges",
    "transaction_id previous_transaction_id",
    *[(2, 1), (3, 2)],
    transactions_raw=make_transactions(
        "txn_timestamp merchant",
        *((at_minute(n), "a") for n in (0, 0, 1, 3)),
        *[(JUNE, None)] * 2,
    ),
)
register_case(
    "amount_outliers",
    "amount median_amount median_deviation",
    (46, 5, 2),
    transactions_raw=make_transactions(
        "amount", *((amount,) for amount in (*range(1, 9), 45, 46))
    ),
)
register_case(
    "customer_identity_clusters",
    "customer_id cluster_id cluster_size",
    *[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    customers_raw=[
        customer(1, phone=None),
        customer(2, ssn="900-00-1234"),
        customer(3, ssn="000000000", phone="(555) 010 0199"),
        customer(4, ssn="000000000", phone=None),
    ],
)
register_case(
    "customer_fuzzy_matches",
    "customer_id other_customer_id name_distance",
    *[(1, 2, 2), (1, 3, 2)],
    customers_raw=[customer(4)]
    + [
        customer(n, first_name=name, zip="1")
        for n, name in enumerate(["Ana", "NAA", "Anaïs"], 1)
    ],
)

# Analytics and streaming

register_case(
    "monthly_account_trend",
    "txn_month total_amount amount_change change_pct running_amount",
    *[
        (parse_utc("2025-04-01"), 10, None, None, 10),
        (MAY, 0, -10, -100, 10),
        (JUNE, 5, 5, None, 15),
    ],
    **TWO_CUSTOMERS,
    transactions_raw=make_transactions(
        "amount txn_timestamp", (10, parse_utc("2025-04-30")), (5, JUNE)
    ),
)
register_case(
    "risk_exposure_cube",
    "rollup_level risk_segment txn_count customer_count flagged_amount",
    *[(3, None, 2, 1, 4000), (3, "high", 1, 1, 0), (7, None, 3, 2, 4000)],
    where="rollup_level IN (3, 7)",
    **TWO_CUSTOMERS,
    transactions_raw=make_transactions("amount account_id", (4000,), (10,), (10, 20)),
)
register_case(
    "stream_pii_copy_alerts",
    "read_at copied_at",
    *[(JUNE, at_minute(0)), (JUNE, at_minute(30))],
    catalog_tags=PII_COLUMN_TAGS,
    audit_log=[make_audit_event(1, JUNE, "ana")] * 2,
    table_lineage=make_lineage(
        *((at_minute(n), "c.s.t", "x", "sandbox", "ANA") for n in (-1, 0, 30, 31))
    ),
)
