"""Repeatable synthetic telecom tables for churn work, from a frame of customer ids.

A customer has a few hidden traits: how long they have been with the company, how
much they use, how good their reception is and how easily they complain. Each trait
is a hash draw of the customer's id. The tables follow from the traits plus noise of
their own, so heavy users are on large plans, poor reception shows in every
measurement, and a customer's months of usage, payments and measurements all fit the
registration date. Any partition can be made anew and gives the same rows.

Child rows are numbered without gaps in customer order. A child's number is its
customer's offset, a prefix sum over the customers, plus its own position, so
children are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.functions.keys import format_key, gated_value, parse_key
from dialtone.functions.scoring import churn_probability
from dialtone.operators.numbering import exclusive_prefix_sums

LAST_DAY = "2024-12-31"
NEWEST_DAYS, LONGEST_DAYS = 210, 2100
MOST_MONTHS, MOST_PAYMENTS, MOST_WEEKS, MOST_TICKETS = 23, 24, 80, 5
COMPLAINING = 0.6

GIVEN_NAMES = ["Ada", "Ben", "Chloé", "Dmitri", "Elif", "Farid", "Grace", "Hugo", "Ines", "Jonas", "Keiko", "Liam", "Mara", "Noor", "Otto", "Priya"]
FAMILY_NAMES = ["Abbott", "Baker", "Costa", "Dubois", "Eriksen", "Fischer", "Grant", "Haddad", "Ito", "Jansen", "Kaur", "Lund", "Moreau", "Novak", "O'Neil", "Pérez"]
PLACES = {("Albany", "NY"): 3, ("Boise", "ID"): 1, ("Chicago", "IL"): 5, ("Denver", "CO"): 3, ("Fresno", "CA"): 4, ("Miami", "FL"): 4, ("Omaha", "NE"): 1, ("Tulsa", "OK"): 1, ("Waco", "TX"): 4}
PLANS = ["Basic", "Standard", "Premium", "Unlimited"]
PLAN_PRICE = [32, 48, 69, 92]
TICKET_TYPES = {"Billing": 4, "Coverage": 3, "Device": 2, "Plan": 1}
REASONS = {"Price": 4, "Coverage": 3, "Service": 2, "Moved": 1}


def id_range(spark, n: int) -> DataFrame:
    """Dense BIGINT ids ``1..n`` in column ``id``."""
    return spark.range(1, n + 1).select(F.col("id").cast("bigint").alias("id"))


def fan_out(df: DataFrame, name: str, start: int, stop: Column) -> DataFrame:
    """One row per index ``start..stop`` (inclusive) of each parent, as INT column ``name``; none if ``stop`` is lower."""
    indexes = F.when(stop >= start, F.sequence(F.lit(start), stop.cast("int"))).otherwise(F.array().cast("array<int>"))
    return df.select("*", F.explode(indexes).alias(name))


def unit(name: str, *keys: str) -> Column:
    """A number in [0, 1) that belongs to the keys and the name of what is drawn."""
    return F.pmod(F.xxhash64(F.lit(name), *keys), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bell(name: str, *keys: str) -> Column:
    """A number in [0, 1) that is mostly near the middle."""
    return (unit(name, *keys) + unit(f"{name} again", *keys) + unit(f"{name} once more", *keys)) / 3


def within(u: Column, low: float, high: float) -> Column:
    """``u`` in [0, 1) spread over whole numbers ``low`` to ``high``."""
    return (F.lit(low) + F.floor(u * (high - low + 1))).cast("int")


def money(amount: Column, low: float, high: float) -> Column:
    """An amount held between two bounds, as decimal(10,2)."""
    return F.greatest(F.lit(low), F.least(F.lit(high), amount)).cast("decimal(10,2)")


def pick(u: Column, weights: Mapping[str, int]) -> Column:
    """The label into whose share of all weights ``u`` falls."""
    total, upto, choice = sum(weights.values()), 0, None
    for label, weight in weights.items():
        upto += weight
        choice = F.when(u < upto / total, label) if choice is None else choice.when(u < upto / total, label)
    return choice.otherwise(list(weights)[-1])


def days_with_us() -> Column:
    """Days from a customer's registration to the last day of the data; newer customers are more common."""
    return (F.lit(NEWEST_DAYS) + F.floor(F.pow(unit("registered", "id"), 1.5) * (LONGEST_DAYS - NEWEST_DAYS))).cast("int")


def appetite() -> Column:
    """How much a customer uses, from 0 to 1."""
    return bell("appetite", "id")


def reception() -> Column:
    """How good a customer's network is, from 0 to 1."""
    return F.sqrt(bell("reception", "id"))


def _last_day() -> Column:
    return F.lit(LAST_DAY).cast("date")


def generate_customers(ids: DataFrame) -> DataFrame:
    """One profile per id: name, age, gender, a city in its state, credit score, registration date."""
    place = pick(unit("place", "id"), {f"{city}|{state}": n for (city, state), n in PLACES.items()})
    rows = ids.select(format_key("CUST", "id", 6).alias("customer_id"), F.col("id").cast("bigint"), place.alias("_place"))
    return rows.select(
        "customer_id",
        F.element_at(F.array(*map(F.lit, GIVEN_NAMES)), within(unit("given name", "id"), 1, len(GIVEN_NAMES))).alias("first_name"),
        F.element_at(F.array(*map(F.lit, FAMILY_NAMES)), within(unit("family name", "id"), 1, len(FAMILY_NAMES))).alias("last_name"),
        within(bell("age", "id"), 18, 74).alias("age"),
        pick(unit("gender", "id"), {"F": 12, "M": 12, "Other": 1}).alias("gender"),
        F.split_part("_place", F.lit("|"), F.lit(2)).alias("state"),
        F.split_part("_place", F.lit("|"), F.lit(1)).alias("city"),
        within(F.sqrt(bell("credit", "id")), 300, 849).alias("credit_score"),
        F.date_sub(_last_day(), days_with_us()).alias("registration_date"),
    )


def _customer_base(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", parse_key("customer_id", "CUST").alias("id"))


def generate_accounts(customers: DataFrame) -> DataFrame:
    """One account per customer: the plan fits the usage, the price the plan and its lines.

    The tenure counts from the end of a first half year on trial.
    """
    plan = within(F.least(F.lit(0.999), appetite() * 0.8 + unit("plan", "id") * 0.3), 1, len(PLANS))
    lines = within(F.pow(unit("lines", "id"), 2), 1, 5)
    rows = _customer_base(customers).select(
        "*", plan.alias("_plan"), lines.alias("_lines"), F.least(F.lit(71), F.floor((days_with_us() - 180) / 30)).cast("int").alias("_tenure"))
    price = money(F.element_at(F.array(*map(F.lit, PLAN_PRICE)), F.col("_plan")) + 7 * F.col("_lines") + 12 * unit("extras", "id"), 30, 149.99)
    return rows.withColumn("_price", price).select(
        format_key("ACC", "id", 6).alias("account_id"),
        "customer_id",
        F.element_at(F.array(*map(F.lit, PLANS)), F.col("_plan")).alias("plan_type"),
        F.col("_price").alias("monthly_charge"),
        F.when(unit("contract", "id") * 40 > F.col("_tenure"), "Month-to-Month").when(unit("term", "id") < 0.5, "One Year").otherwise("Two Year").alias("contract_type"),
        (unit("paperless", "id") < 0.7).alias("paperless_billing"),
        pick(unit("pays by", "id"), {"Credit Card": 5, "Bank Transfer": 3, "Electronic Check": 2}).alias("payment_method"),
        (unit("autopay", "id") < 0.55).alias("autopay_enabled"),
        F.col("_tenure").alias("tenure_months"),
        (F.col("_price") * F.col("_tenure")).cast("decimal(10,2)").alias("total_charges"),
        (unit("protection", "id") < 0.3).alias("device_protection"),
        (unit("support", "id") < 0.25).alias("tech_support"),
        (F.col("_lines") > 2).alias("family_plan"),
        F.col("_lines").alias("num_lines"),
    )


def _child_counts() -> dict[str, tuple[Column, int]]:
    """Per kind of child: how many a customer has, and the most that anyone can have.

    Payments start with the registration, metered usage after three months and network reports
    after 130 days. A fixed share of the customers has tickets, and another sends reports.
    """
    days = days_with_us()
    complains = unit("complains", "id")
    reports = unit("reports", "id") < 0.8
    return {
        "usage": (F.least(F.lit(MOST_MONTHS), F.floor(days / 30) - 3), MOST_MONTHS),
        "tickets": (F.when(complains < COMPLAINING, 1 + F.floor(F.pow(complains / COMPLAINING, 1.5) * MOST_TICKETS)).otherwise(0), MOST_TICKETS),
        "payments": (F.least(F.lit(MOST_PAYMENTS), F.floor(days / 30)), MOST_PAYMENTS),
        "network": (F.when(reports, F.least(F.lit(MOST_WEEKS), F.floor((days - 130) / 7))).otherwise(0), MOST_WEEKS),
    }


CHILD_ROWS_PER_TASK = 2_000_000


def child_offsets(customers: DataFrame, kinds: Sequence[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Per customer and child kind, the number of children before it in customer order (``_first_<kind>``).

    One range sort of the customers serves every kind.
    """
    counts = _child_counts()
    return exclusive_prefix_sums(_customer_base(customers), ["customer_id"],
                                 {f"_first_{k}": counts[k][0] for k in kinds or counts}, num_partitions=num_partitions)


def _numbered_children(customers: DataFrame, kind: str, offsets: DataFrame | None, num_partitions: int | None) -> DataFrame:
    """A row per child with its position ``nth`` from 0 and its gap-free number ``_n``.

    Customers are first spread over enough tasks for their children.
    """
    count, most = _child_counts()[kind]
    base = offsets if offsets is not None else child_offsets(customers, [kind], num_partitions)
    cores = customers.sparkSession.sparkContext.defaultParallelism
    tasks = num_partitions or max(cores, customers.count() * most // CHILD_ROWS_PER_TASK + 1)
    parents = base.select("customer_id", "id", F.col(f"_first_{kind}").alias("_first")).repartition(tasks, "customer_id")
    return fan_out(parents, "nth", 0, count - 1).withColumn("_n", F.col("_first") + F.col("nth") + 1)


def generate_usage_data(customers: DataFrame, num_partitions: int | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """A row for each of a customer's last 4 to 23 months; calls fall and data grows with a customer's appetite."""
    rows = _numbered_children(customers, "usage", offsets, num_partitions)
    count = _child_counts()["usage"][0]
    month = F.add_months(_last_day(), (F.col("nth") - count + 1).cast("int"))
    level, own = appetite(), ("id", "nth")
    abroad = unit("abroad", *own) < 0.1
    return rows.select(
        format_key("USG", "_n", 8).alias("usage_id"),
        "customer_id",
        F.date_format(month, "yyyy-MM").alias("usage_month"),
        within(bell("voice", *own) * (1 - level / 2), 0, 2400).alias("voice_minutes"),
        within(F.pow(unit("sms", *own), 3), 0, 900).alias("sms_count"),
        money(level * bell("data", *own) * 160, 0, 100).alias("data_usage_gb"),
        money(F.when(abroad, 5 + 40 * unit("roaming", *own)).otherwise(0.0), 0, 50).alias("roaming_charges"),
        money((level * bell("over", *own) - 0.3) * 90, 0, 30).alias("overage_charges"),
        F.when(abroad, within(unit("foreign calls", *own), 1, 60)).otherwise(0).alias("international_calls"),
        within(level * unit("peak", *own), 0, 180).alias("peak_usage_hours"),
    )


def generate_support_tickets(customers: DataFrame, num_partitions: int | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """One to five tickets for 60 % of the customers; urgent ones are closed sooner, slow ones are rated lower."""
    own = ("id", "nth")
    rows = _numbered_children(customers, "tickets", offsets, num_partitions).select(
        "*", within(unit("urgency", *own), 0, 3).alias("_urgent"), (unit("closed", *own) < 0.85).alias("_closed"))
    days = (1 + F.floor(F.pow(unit("effort", *own), 2) * (20 - 5 * F.col("_urgent")))).cast("int")
    created = F.date_sub(_last_day(), (21 + F.floor(unit("created", *own) * (days_with_us() - 21))).cast("int"))
    return rows.withColumns({"_days": days, "_created": created}).select(
        format_key("TKT", "_n", 7).alias("ticket_id"),
        "customer_id",
        pick(unit("about", *own), TICKET_TYPES).alias("ticket_type"),
        F.element_at(F.array(*map(F.lit, ["Low", "Medium", "High", "Critical"])), F.col("_urgent") + 1).alias("priority"),
        F.when(F.col("_closed"), F.when(unit("filed", *own) < 0.5, "Closed").otherwise("Resolved")).when(
            unit("started", *own) < 0.5, "In Progress").otherwise("Open").alias("status"),
        F.col("_created").alias("created_date"),
        gated_value(F.col("_closed"), F.date_add("_created", F.col("_days"))).alias("resolved_date"),
        gated_value(F.col("_closed"), F.col("_days")).cast("int").alias("resolution_time_days"),
        F.when(F.col("_closed") & (unit("answers", *own) < 0.7), F.greatest(F.lit(1), 5 - F.floor(F.col("_days") / 5) - within(unit("mood", *own), 0, 1))).cast(
            "int").alias("satisfaction_score"),
        (F.col("_urgent") * unit("escalates", *own) > 1.5).alias("escalated"),
    )


def generate_billing_payments(customers: DataFrame, num_partitions: int | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """A payment every 30 days, 7 to 24 in all; some customers are far less reliable than others."""
    own = ("id", "nth")
    risk = F.pow(unit("reliable", "id"), 4)
    failed = unit("fails", *own) < 0.02 + 0.2 * risk
    rows = _numbered_children(customers, "payments", offsets, num_partitions).select("*", failed.alias("_failed"))
    late = ~F.col("_failed") & (unit("late", *own) < 0.04 + 0.5 * risk)
    count = _child_counts()["payments"][0]
    return rows.withColumn("_late", late).select(
        format_key("PAY", "_n", 8).alias("payment_id"),
        "customer_id",
        F.date_sub(_last_day(), (30 * (count - 1 - F.col("nth"))).cast("int")).alias("payment_date"),
        money(30 + 100 * appetite() + 15 * unit("amount", *own), 30, 149.99).alias("amount"),
        F.when(F.col("_failed"), "Failed").otherwise("Success").alias("payment_status"),
        F.col("_late").alias("late_payment"),
        gated_value(F.col("_late"), within(F.pow(unit("days late", *own), 2), 1, 30), 0).cast("int").alias("days_late"),
        pick(unit("pays by", "id"), {"Credit Card": 5, "Bank Transfer": 3, "Electronic Check": 2}).alias("payment_method"),
    )


def generate_network_quality(customers: DataFrame, num_partitions: int | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """Weekly measurements, 11 to 80, for four fifths of the customers, all around the customer's own reception."""
    rows = _numbered_children(customers, "network", offsets, num_partitions)
    count = _child_counts()["network"][0]
    own = ("id", "nth")
    level = F.least(F.lit(1.0), F.greatest(F.lit(0.0), reception() + (bell("week", *own) - 0.5) * 0.4))
    return rows.withColumn("_q", level).select(
        format_key("QUA", "_n", 8).alias("quality_id"),
        "customer_id",
        F.date_sub(_last_day(), (7 * (count - 1 - F.col("nth"))).cast("int")).alias("measurement_date"),
        money(10 + 180 * F.col("_q") * (0.7 + 0.3 * unit("down", *own)), 10, 199.99).alias("avg_download_speed_mbps"),
        money(5 + 40 * F.col("_q") * (0.6 + 0.4 * unit("up", *own)), 5, 49.99).alias("avg_upload_speed_mbps"),
        money(-110 + 55 * F.col("_q"), -110, -50.01).alias("signal_strength"),
        money(9 * (1 - F.col("_q")) * unit("drops", *own), 0, 9.99).alias("call_drop_rate"),
        money(99.99 - 4.9 * (1 - F.col("_q")), 95, 99.99).alias("network_availability"),
        money(12 + 130 * (1 - F.col("_q")) + 8 * unit("latency", *own), 10, 149.99).alias("latency_ms"),
        money(0.5 + 14 * (1 - reception()), 0.5, 14.99).alias("tower_distance_km"),
    )


def generate_churn_labels(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account the rule's churn probability, an outcome drawn with it, and a date and reason for those who left."""
    scored = customers.select("customer_id").join(accounts, "customer_id").select(
        "customer_id", "account_id", parse_key("customer_id", "CUST").alias("id"), churn_probability().alias("_p"))
    left = F.col("churned") == 1
    return scored.withColumn("churned", (unit("leaves", "id") < F.col("_p").cast("double")).cast("int")).select(
        "customer_id",
        "account_id",
        "churned",
        gated_value(left, F.date_sub(_last_day(), within(unit("left on", "id"), 0, 110))).alias("churn_date"),
        gated_value(left, pick((unit("reason", "id") + reception()) / 2, REASONS)).alias("churn_reason"),
        F.round(F.col("_p") * 100, 2).cast("decimal(10,2)").alias("churn_probability_score"),
    )
