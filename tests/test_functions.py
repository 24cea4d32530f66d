"""Column functions: keys and the churn-risk rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dialtone.functions import keys, scoring


def test_gated_value(spark):
    row = spark.range(1).select(
        keys.gated_value(F.lit(False), F.lit(3)).alias("none"), keys.gated_value(F.lit(False), F.lit(3), 0).alias("zero"),
        keys.gated_value(F.lit(True), F.lit(3)).alias("three")).first()
    assert tuple(row) == (None, 0, 3)


def test_keys_round_trip_and_widen(spark):
    row = spark.range(1).select(
        keys.format_key("CUST", F.lit(42), 6).alias("k"),
        keys.format_key("CUST", F.lit(1234567), 6).alias("wide"),
        keys.parse_key(F.lit("CUST000042"), "CUST").alias("n"),
        keys.parse_key(F.lit("CUSTx"), "CUST").alias("bad"),
    ).first()
    assert (row.k, row.wide, row.n, row.bad) == ("CUST000042", "CUST1234567", 42, None)


# (contract, tenure, monthly charge, autopay) -> score, worked by hand from the rule.
SCORING_CASES = [
    ("Month-to-Month", 5, "100.01", False, 85),
    ("Month-to-Month", 6, "100.00", True, 55),
    ("One Year", 5, "50.00", False, 60),
    ("Month-to-Month", 12, "120.00", False, 65),
    ("Two Year", 36, "30.00", True, 15),
    ("Two Year", 37, "30.00", True, 0),
]


def test_churn_score_cases(spark):
    rows = [(c, t, Decimal(m), a) for c, t, m, a, _ in SCORING_CASES]
    df = spark.createDataFrame(
        rows, "contract_type string, tenure_months int, monthly_charge decimal(10,2), autopay_enabled boolean"
    )
    got = [r.s for r in df.select(scoring.churn_score().alias("s")).collect()]
    assert got == [Decimal(s) for *_, s in SCORING_CASES]
    assert df.select(scoring.churn_score().alias("s")).schema["s"].dataType.simpleString() == "decimal(10,2)"
