"""Data-quality operators over the churn tables: counts, value rules, orphans, duplicates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHURN_TABLES = [
    "customers",
    "accounts",
    "usage_data",
    "support_tickets",
    "network_quality",
    "churn_labels",
]

FACT_TABLES = ["accounts", "usage_data", "support_tickets", "network_quality", "churn_labels"]


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table plus a ``total`` row.

    Each count is a global aggregate over an empty projection, so the scans
    read no column data; the union of one-row results is tiny.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    per_table = reduce(DataFrame.unionByName, counts)
    total = per_table.agg(F.lit("total").alias("table_name"), F.sum("n_rows").alias("n_rows"))
    return per_table.unionByName(total).select(
        "table_name", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def _between(c: str, lo, hi) -> Column:
    return F.coalesce(F.col(c).between(lo, hi), F.lit(False))


def _null_or_between(c: str, lo, hi) -> Column:
    return F.col(c).isNull() | F.col(c).between(lo, hi)


def value_rules() -> dict[str, dict[str, Column]]:
    """The project's value rules: table -> rule name -> condition a valid row meets.

    A NULL in a checked non-nullable value fails its rule.
    """
    return {
        "customers": {
            "age_range": _between("age", 18, 74),
            "credit_range": _null_or_between("credit_score", 300, 849),
        },
        "accounts": {
            "charge_range": _between("monthly_charge", 30, 149.99),
            "tenure_range": _between("tenure_months", 1, 71),
        },
        "usage_data": {
            "month_format": F.coalesce(
                F.col("usage_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit(False)
            ),
        },
        "support_tickets": {
            "resolution_pair": F.col("resolved_date").isNull()
            == F.col("resolution_time_days").isNull(),
            "rating_range": _null_or_between("satisfaction_score", 1, 5),
        },
        "network_quality": {
            "signal_range": _between("signal_strength", -110, -50),
        },
        "churn_labels": {
            "churn_fields": F.coalesce(
                F.when(
                    F.col("churned") == 1,
                    F.col("churn_date").isNotNull() & F.col("churn_reason").isNotNull(),
                ).otherwise(F.col("churn_date").isNull() & F.col("churn_reason").isNull()),
                F.lit(False),
            )
        },
    }


def rule_failures(name: str, df: DataFrame) -> DataFrame:
    """One row per (row, failed rule) of table ``name``, with the row's columns as JSON.

    All rules of a table are evaluated in one pass: an array of the failed
    rule names is built per row and exploded, so a row breaking two rules
    gives two rows and a clean row gives none.
    """
    rules = value_rules()[name]
    failed = F.filter(
        F.array(*[F.when(~ok, F.lit(rule)) for rule, ok in rules.items()]),
        lambda r: r.isNotNull(),
    )
    first = df.columns[0]
    return df.select(
        F.lit(name).alias("table_name"),
        F.col(first).cast("string").alias("row_id"),
        F.explode(failed).alias("rule"),
        F.to_json(F.struct(*df.columns)).alias("row_json"),
    )


def passing_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows of table ``name`` that satisfy every rule of that table."""
    rules = value_rules()[name]
    return df.filter(reduce(lambda a, b: a & b, rules.values()))


def validate_churn_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every (table, row, rule) failure over the churn tables that have rules."""
    parts = [rule_failures(n, df) for n, df in tables.items() if n in value_rules()]
    return reduce(DataFrame.unionByName, parts)


def orphan_fact_rows(customers: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact table and unknown ``customer_id``: how many rows name no customer.

    All tables are counted per ``customer_id`` in one aggregate, with partial
    counts before the shuffle, so a hot customer costs one row per task. A join
    would not do: Spark moves an anti-join below the counts, and then shuffles
    and sorts every fact row. A NULL names no customer.
    """
    known = customers.select("customer_id", F.lit(None).cast("string").alias("table_name"))
    rows = reduce(
        DataFrame.unionByName,
        [df.select("customer_id", F.lit(name).alias("table_name")) for name, df in facts.items()],
        known.filter(F.col("customer_id").isNotNull()),
    )
    counts = [
        F.struct(F.lit(name).alias("table_name"), F.col(f"n{i}").alias("n_rows"))
        for i, name in enumerate(facts)
    ]
    per_customer = rows.groupBy("customer_id").agg(
        F.count_if(F.col("table_name").isNull()).alias("known"),
        *(F.count_if(F.col("table_name") == name).alias(f"n{i}") for i, name in enumerate(facts)),
    )
    orphans = per_customer.filter("known = 0").select("customer_id", F.inline(F.array(*counts)))
    return orphans.filter("n_rows > 0").select("table_name", "customer_id", "n_rows")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows: exact copies (NULL equal to NULL) appear once; all columns kept.

    A hash aggregate on every column with map-side combine, so copies that
    land in the same task collapse before the shuffle.
    """
    return df.distinct()


TABLE_COUNTS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS n_rows FROM customers
UNION ALL SELECT 'accounts', COUNT(*) FROM accounts
UNION ALL SELECT 'usage_data', COUNT(*) FROM usage_data
UNION ALL SELECT 'support_tickets', COUNT(*) FROM support_tickets
UNION ALL SELECT 'network_quality', COUNT(*) FROM network_quality
UNION ALL SELECT 'churn_labels', COUNT(*) FROM churn_labels
UNION ALL SELECT 'total', (SELECT COUNT(*) FROM customers) + (SELECT COUNT(*) FROM accounts)
  + (SELECT COUNT(*) FROM usage_data) + (SELECT COUNT(*) FROM support_tickets)
  + (SELECT COUNT(*) FROM network_quality) + (SELECT COUNT(*) FROM churn_labels)
"""

VALIDATE_CHURN_TABLES_SQL = """
SELECT 'customers' AS table_name, customer_id AS row_id, 'age_range' AS rule FROM customers
  WHERE NOT coalesce(age BETWEEN 18 AND 74, false)
UNION ALL SELECT 'customers', customer_id, 'credit_range' FROM customers
  WHERE credit_score IS NOT NULL AND NOT (credit_score BETWEEN 300 AND 849)
UNION ALL SELECT 'accounts', account_id, 'charge_range' FROM accounts
  WHERE NOT coalesce(monthly_charge BETWEEN 30 AND 149.99, false)
UNION ALL SELECT 'accounts', account_id, 'tenure_range' FROM accounts
  WHERE NOT coalesce(tenure_months BETWEEN 1 AND 71, false)
UNION ALL SELECT 'usage_data', usage_id, 'month_format' FROM usage_data
  WHERE NOT coalesce(regexp_full_match(usage_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
UNION ALL SELECT 'support_tickets', ticket_id, 'resolution_pair' FROM support_tickets
  WHERE (resolved_date IS NULL) <> (resolution_time_days IS NULL)
UNION ALL SELECT 'support_tickets', ticket_id, 'rating_range' FROM support_tickets
  WHERE satisfaction_score IS NOT NULL AND NOT (satisfaction_score BETWEEN 1 AND 5)
UNION ALL SELECT 'network_quality', quality_id, 'signal_range' FROM network_quality
  WHERE NOT coalesce(signal_strength BETWEEN -110 AND -50, false)
UNION ALL SELECT 'churn_labels', customer_id, 'churn_fields' FROM churn_labels
  WHERE NOT coalesce(CASE WHEN churned = 1 THEN churn_date IS NOT NULL AND churn_reason IS NOT NULL
                          ELSE churn_date IS NULL AND churn_reason IS NULL END, false)
"""

ORPHAN_FACT_ROWS_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM customers),
f AS (
  SELECT 'accounts' AS table_name, customer_id FROM accounts
  UNION ALL SELECT 'usage_data', customer_id FROM usage_data
  UNION ALL SELECT 'support_tickets', customer_id FROM support_tickets
  UNION ALL SELECT 'network_quality', customer_id FROM network_quality
  UNION ALL SELECT 'churn_labels', customer_id FROM churn_labels
)
SELECT table_name, customer_id, COUNT(*) AS n_rows
FROM f WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.customer_id = f.customer_id)
GROUP BY table_name, customer_id
"""

DEDUPE_USAGE_DATA_SQL = "SELECT DISTINCT * FROM usage_data"
