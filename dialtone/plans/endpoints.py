"""Endpoint-audit queries over the ``serving_endpoints`` inventory table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtone.operators import policy
from dialtone.session import fresh_folder
from dialtone.sources.sinks import create_tables
from dialtone.sources.tables import read_table

# Audit parameters: foundation-model endpoints carry this name prefix, and
# only these model names may serve traffic without a limit.
MODEL_PREFIX = "fm-"
ALLOW_LIST = ["fm-orion-70b-instruct", "fm-orion-405b-instruct", "fm-lyra-8b-chat"]

CLASSIFY_ENDPOINTS_SQL = (
    f"SELECT endpoint_id, workspace_id, name, action, planned_calls_per_minute, gateway_configured "
    f"FROM ({policy.classify_sql(MODEL_PREFIX, ALLOW_LIST)})"
)
POLICY_SUMMARY_SQL = policy.policy_summary_sql(MODEL_PREFIX, ALLOW_LIST)
POLICY_SUMMARY_BY_WORKSPACE_SQL = policy.policy_summary_by_workspace_sql(MODEL_PREFIX, ALLOW_LIST)
AUDIT_ENDPOINTS_SQL = policy.audit_sql(MODEL_PREFIX, ALLOW_LIST)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.classify_endpoints(
        read_table(spark, data_dir, "serving_endpoints"), ALLOW_LIST, MODEL_PREFIX
    )


def classify_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every endpoint labelled skipped, approved or restricted, with its planned limit."""
    return _classified(spark, data_dir).select(
        "endpoint_id", "workspace_id", "name", "action", "planned_calls_per_minute",
        "gateway_configured",
    )


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved, restricted and errored endpoint counts."""
    return policy.policy_summary(_classified(spark, data_dir))


def policy_summary_by_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved, restricted, errored and skipped counts per workspace."""
    return policy.policy_summary_by_workspace(_classified(spark, data_dir))


def audit_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole audit run; see ``run_audit``."""
    return run_audit(spark, read_table(spark, data_dir, "serving_endpoints"),
                     fresh_folder(spark, "audit"))["outcomes"]


def run_audit(spark: SparkSession, inventory: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Classify the inventory, write the planned limits and counters, report per endpoint.

    Writes ``planned_rate_limits`` (a zero-calls-per-minute setting for every
    restricted endpoint), ``outcomes`` and ``counters`` under ``out_dir``. A
    failure to read the inventory propagates and aborts the run before
    anything is written.
    """
    classified = policy.classify_endpoints(inventory, ALLOW_LIST, MODEL_PREFIX)
    outputs = {
        "planned_rate_limits": policy.planned_rate_limits(classified),
        "outcomes": policy.audit_outcomes(classified),
        "counters": policy.policy_summary(classified),
    }
    stored = create_tables({f"{out_dir}/{name}": df for name, df in outputs.items()})
    return {name: stored[f"{out_dir}/{name}"] for name in outputs}
