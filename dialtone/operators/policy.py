"""Endpoint policy audit: classify serving endpoints against a model prefix and an allow-list.

The allow-list is a handful of model names supplied by the caller, so it is
matched as an in-expression hash set inside each task: the inventory is
classified in one pass with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classify_endpoints(inventory: DataFrame, allow_list: Sequence[str], prefix: str) -> DataFrame:
    """Label every endpoint ``skipped``, ``approved`` or ``restricted``.

    ``skipped``: the name is NULL, empty or lacks ``prefix`` (case-sensitive).
    ``approved``: the name equals an allow-list entry exactly (no trimming).
    ``restricted``: any other prefixed name; it carries a planned limit of 0
    calls per minute. Approved endpoints count with or without a gateway.
    """
    names = sorted(set(allow_list))
    name = F.col("name")
    allowed = F.coalesce(name.isin(names), F.lit(False))
    prefixed = F.coalesce(name.startswith(prefix) & (F.length(name) > 0), F.lit(False))
    action = (
        F.when(~prefixed, F.lit("skipped"))
        .when(allowed, F.lit("approved"))
        .otherwise(F.lit("restricted"))
    )
    return inventory.select(
        "endpoint_id",
        "workspace_id",
        "name",
        action.alias("action"),
        F.when(action == "restricted", F.lit(0)).cast("int").alias("planned_calls_per_minute"),
        "gateway_configured",
        *([F.col("error")] if "error" in inventory.columns else [F.lit(None).cast("string").alias("error")]),
    )


def _counters(has_error):
    act = F.col("action")
    return [
        F.count_if((act == "approved") & ~has_error).alias("approved"),
        F.count_if((act == "restricted") & ~has_error).alias("restricted"),
        F.count_if(act.isin("approved", "restricted") & has_error).alias("errors"),
    ]


def policy_summary(classified: DataFrame) -> DataFrame:
    """Approved, restricted and errored endpoint counts; skipped rows count nowhere.

    A row with a non-NULL ``error`` counts as an error instead of its action.
    """
    return classified.agg(*_counters(F.col("error").isNotNull()))


def policy_summary_by_workspace(classified: DataFrame) -> DataFrame:
    """Per workspace: approved, restricted, errored and skipped counts."""
    return classified.groupBy("workspace_id").agg(
        *_counters(F.col("error").isNotNull()),
        F.count_if(F.col("action") == "skipped").alias("skipped"),
    )


def audit_outcomes(classified: DataFrame) -> DataFrame:
    """Per non-skipped endpoint: action, ``ok``/``error`` outcome and planned limit."""
    return classified.filter(F.col("action") != "skipped").select(
        "endpoint_id",
        "workspace_id",
        "name",
        "action",
        F.when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.lit("ok")).alias("outcome"),
        "planned_calls_per_minute",
    )


def planned_rate_limits(classified: DataFrame) -> DataFrame:
    """The gateway settings to apply: a 0-calls-per-minute limit per restricted endpoint."""
    return classified.filter(F.col("action") == "restricted").select(
        "endpoint_id",
        "workspace_id",
        "name",
        F.lit("endpoint").alias("key"),
        F.lit(0).cast("int").alias("calls"),
        F.lit(1).cast("int").alias("renewal_period_minutes"),
    )


def classify_sql(prefix: str, allow_list: Sequence[str]) -> str:
    """Reference SQL (DuckDB): the classified inventory."""
    names = ", ".join("'" + n.replace("'", "''") + "'" for n in allow_list)
    p = prefix.replace("'", "''")
    return f"""
SELECT endpoint_id, workspace_id, name,
  CASE WHEN name IS NULL OR name = '' OR NOT starts_with(name, '{p}') THEN 'skipped'
       WHEN name IN ({names}) THEN 'approved' ELSE 'restricted' END AS action,
  CASE WHEN name IS NULL OR name = '' OR NOT starts_with(name, '{p}') THEN NULL
       WHEN name IN ({names}) THEN NULL ELSE 0 END AS planned_calls_per_minute,
  gateway_configured, error
FROM serving_endpoints
"""


def policy_summary_sql(prefix: str, allow_list: Sequence[str]) -> str:
    """Reference SQL (DuckDB): the three audit counters."""
    return f"""
WITH c AS ({classify_sql(prefix, allow_list)})
SELECT COUNT(*) FILTER (WHERE action = 'approved' AND error IS NULL) AS approved,
  COUNT(*) FILTER (WHERE action = 'restricted' AND error IS NULL) AS restricted,
  COUNT(*) FILTER (WHERE action <> 'skipped' AND error IS NOT NULL) AS errors
FROM c
"""


def policy_summary_by_workspace_sql(prefix: str, allow_list: Sequence[str]) -> str:
    """Reference SQL (DuckDB): counters per workspace."""
    return f"""
WITH c AS ({classify_sql(prefix, allow_list)})
SELECT workspace_id,
  COUNT(*) FILTER (WHERE action = 'approved' AND error IS NULL) AS approved,
  COUNT(*) FILTER (WHERE action = 'restricted' AND error IS NULL) AS restricted,
  COUNT(*) FILTER (WHERE action <> 'skipped' AND error IS NOT NULL) AS errors,
  COUNT(*) FILTER (WHERE action = 'skipped') AS skipped
FROM c GROUP BY workspace_id
"""


def audit_sql(prefix: str, allow_list: Sequence[str]) -> str:
    """Reference SQL (DuckDB): per-endpoint audit outcome."""
    return f"""
WITH c AS ({classify_sql(prefix, allow_list)})
SELECT endpoint_id, workspace_id, name, action,
  CASE WHEN error IS NOT NULL THEN 'error' ELSE 'ok' END AS outcome, planned_calls_per_minute
FROM c WHERE action <> 'skipped'
"""
