"""The endpoint policy on a small made-up inventory."""

from __future__ import annotations

from dialtone.operators import policy

INVENTORY = "endpoint_id string, workspace_id bigint, name string, gateway_configured boolean, error string"


def test_classification_rule(spark):
    rows = [
        ("e1", 1, "fm-a", True, None), ("e2", 1, "fm-a", False, None), ("e3", 1, "fm-b", True, None),
        ("e4", 1, "fm-A", False, "denied"), ("e5", 2, "FM-a", True, None), ("e6", 2, "custom", True, None),
        ("e7", 2, "", True, None), ("e8", 2, None, True, None), ("e9", 3, "fm-a ", True, None),
    ]
    inv = spark.createDataFrame(rows, INVENTORY)
    got = {r.endpoint_id: (r.action, r.planned_calls_per_minute)
           for r in policy.classify_endpoints(inv, ["fm-a"], "fm-").collect()}
    assert got == {
        "e1": ("approved", None), "e2": ("approved", None), "e3": ("restricted", 0),
        "e4": ("restricted", 0), "e5": ("skipped", None), "e6": ("skipped", None),
        "e7": ("skipped", None), "e8": ("skipped", None), "e9": ("restricted", 0),
    }
    classified = policy.classify_endpoints(inv, ["fm-a"], "fm-")
    s = policy.policy_summary(classified).first()
    assert (s.approved, s.restricted, s.errors) == (2, 2, 1)
    by_ws = {r.workspace_id: tuple(r)[1:] for r in policy.policy_summary_by_workspace(classified).collect()}
    assert by_ws == {1: (2, 1, 1, 0), 2: (0, 0, 0, 4), 3: (0, 1, 0, 0)}
    limits = policy.planned_rate_limits(classified).collect()
    assert sorted(r.endpoint_id for r in limits) == ["e3", "e4", "e9"] and all(r.calls == 0 for r in limits)
