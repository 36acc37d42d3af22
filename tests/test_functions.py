"""Tests for column expressions against truth tables and plain Python. All PII is synthetic."""

import hmac
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.awkward_data import COMMAND_FRAGMENTS
from tests.helpers import collect_tuples, parse_utc
from vaultmere.functions import money
from vaultmere.functions.fraud_rule import STANDARD_RULE, FraudRule
from vaultmere.functions.masks import mask_column
from vaultmere.functions.pii import PII_KINDS
from vaultmere.functions.tokens import tokenize_identifier
from vaultmere.functions.utc import utc_date, utc_hour, utc_month
from vaultmere.sources.literals import literal_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}",
    "phone": r"\+1-[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "ssn": r"(?<![0-9])([0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])",
}


def texts(spark, values):
    return literal_table(spark, [(value,) for value in values], "text string")


def flags(spark, rule, amount, country):
    df = literal_table(
        spark, [(Decimal(amount), country)], "amount decimal(12,2), country string"
    )
    return collect_tuples(df.select(*rule.flags().values()))[0]


@pytest.mark.parametrize(
    ("amount", "country", "expected"),
    [
        ("3000.01", "GBR", (True, True, True, "High value + foreign country")),
        ("3000.01", "USA", (False, True, True, "High value transaction")),
        ("3000.01", None, (None, True, True, "High value transaction")),
        ("3000.00", "GBR", (True, False, True, "Elevated foreign transaction")),
        ("1000.01", "usa", (True, False, True, "Elevated foreign transaction")),
        ("3000.00", "USA", (False, False, False, None)),
        ("1000.01", None, (None, False, None, None)),
        ("1000.00", "GBR", (True, False, False, None)),
        ("1000.00", None, (None, False, False, None)),
    ],
)
def test_fraud_rule_truth_table(spark, amount, country, expected):
    assert flags(spark, STANDARD_RULE, amount, country) == expected


def test_fraud_rule_accepts_custom_limits_and_home_country(spark):
    rule = FraudRule(high_limit=500, foreign_limit=50, home_country="GBR")
    assert flags(spark, rule, "60", "USA") == (
        True,
        False,
        True,
        "Elevated foreign transaction",
    )
    assert flags(spark, rule, "501", "GBR") == (
        False,
        True,
        True,
        "High value transaction",
    )


@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        (
            "ssn",
            {"900001234": "XXX-XX-1234", "12": "XXX-XX-12", "": "XXX-XX-", None: None},
        ),
        (
            "phone",
            {"+1-555-010-0199": "XXX-XXX-0199", "0199 ": "XXX-XXX-199 ", None: None},
        ),
        (
            "email",
            {"a@b.example": "***@b.example", "a@b@c": "***@b", "a@": "***@", "a": None},
        ),
    ],
)
def test_mask(spark, mask, expected):
    assert (
        dict(
            collect_tuples(
                texts(spark, expected).select("text", mask_column(mask, "text"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("kind", PII_KINDS, ids=lambda kind: kind.name)
def test_pii_detection_matches_reference_regex(spark, kind):
    rng = random.Random(0)
    samples = ["".join(rng.choices(COMMAND_FRAGMENTS, k=6)) for _ in range(2000)]
    df = texts(spark, samples)
    text_col = col("text")
    result_df = df.select(
        kind.redact(text_col), kind.count_in(text_col), kind.occurs_in(text_col)
    )

    expected = (
        re.subn(REFERENCE_PATTERNS[kind.name], f"[{kind.name.upper()}]", s)
        for s in samples
    )
    assert collect_tuples(result_df) == [
        (redacted, count, count > 0) for redacted, count in expected
    ]


def test_email_is_detected_after_million_character_word(spark):
    long_text_df = texts(spark, ["x" * 1_000_000 + " a@b.example"])
    assert collect_tuples(long_text_df.select(PII_KINDS[0].count_in(col("text")))) == [
        (1,)
    ]


@pytest.mark.parametrize(
    "secret", ["made-up", "made-up and longer than one block " * 3]
)
def test_token_matches_standard_hmac(spark, secret):
    tokens_df = spark.range(-1, 2).select(
        tokenize_identifier(col("id"), "account", secret)
    )
    digests = (
        hmac.digest(secret.encode(), b"account:%d" % n, "sha256") for n in (-1, 0, 1)
    )
    assert collect_tuples(tokens_df) == [(digest[:16].hex(),) for digest in digests]


def test_mean_and_percent_round_half_up_without_double_rounding(spark):
    result_df = spark.range(1).select(
        money.mean(lit(Decimal("0.03")).cast(money.TOTAL_TYPE), lit(2).cast("bigint")),
        money.mean(
            lit(Decimal("49999.99")).cast(money.TOTAL_TYPE), lit(10**7).cast("bigint")
        ),
        money.percent(lit(1), lit(20_000)),
        money.percent(lit(0), lit(0)),
    )
    assert collect_tuples(result_df) == [
        (Decimal("0.02"), Decimal("0.00"), Decimal("0.01"), None)
    ]


@pytest.mark.parametrize("moment", ["2025-03-01T00:00", "1969-12-31T23:59:59.999999"])
def test_date_parts_use_utc_regardless_of_session_timezone(spark, moment):
    timestamp = parse_utc(moment)
    parts_df = spark.range(1).select(
        [f(lit(timestamp)) for f in (utc_date, utc_hour, utc_month)]
    )
    assert collect_tuples(parts_df) == [
        (timestamp.date(), timestamp.hour, parse_utc(moment[:8] + "01"))
    ]
