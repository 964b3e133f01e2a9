"""Registry change replay against a brute-force sequential fold on small built batches."""

import datetime as dt
import random

from feederlake.operators import registry as REG
from feederlake.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def fold(initial, changes):
    """Apply changes one by one in change_id order."""
    reg = {m: dict(r) for m, r in initial.items()}
    out = {}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        m, a = c["meter_id"], c["action"]
        cur = reg.get(m)
        if a == "onboard":
            if not c["feeder_name"]:
                out[c["change_id"]] = "missing_field"
                continue
            out[c["change_id"]] = "updated" if cur else "created"
            row = cur or {"disco": None, "metadata": {}}
            row.update(feeder_name=c["feeder_name"], expected_interval_s=c["expected_interval_s"] or 15,
                       status="active")
            if c["disco"] is not None:
                row["disco"] = c["disco"]
            row["metadata"] = {**row["metadata"], **(c["metadata"] or {})}
            reg[m] = row
        elif a == "set_status":
            if c["new_status"] not in ("active", "inactive"):
                out[c["change_id"]] = "invalid_status"
            elif not cur or cur["status"] == "decommissioned":
                out[c["change_id"]] = "not_found"
            else:
                cur["status"] = c["new_status"]
                out[c["change_id"]] = "applied"
        elif a == "decommission":
            if cur:
                cur["status"] = "decommissioned"
            out[c["change_id"]] = "decommissioned" if cur else "not_found"
        elif a == "purge":
            out[c["change_id"]] = "purged" if cur else "not_found"
            reg.pop(m, None)
        else:
            out[c["change_id"]] = "unknown_action"
    return reg, out


def test_replay_matches_sequential_fold(spark):
    rnd = random.Random(7)
    meters = ["A", "B", "C", "D"]
    initial = {"A": {"feeder_name": "fa", "expected_interval_s": 60, "status": "active", "disco": "X",
                     "metadata": {"k": "0"}},
               "B": {"feeder_name": "fb", "expected_interval_s": 15, "status": "decommissioned", "disco": None,
                     "metadata": {}}}
    changes = []
    for i in range(1, 80):
        a = rnd.choice(["onboard", "onboard", "set_status", "decommission", "purge", "Purge"])
        changes.append({"change_id": i, "meter_id": rnd.choice(meters), "action": a,
                        "feeder_name": rnd.choice(["n1", "n2", "", None]) if a == "onboard" else None,
                        "expected_interval_s": rnd.choice([None, 30]) if a == "onboard" else None,
                        "disco": rnd.choice([None, "Y"]) if a == "onboard" else None,
                        "metadata": {"k": str(i)} if a == "onboard" and rnd.random() < 0.5 else None,
                        "new_status": rnd.choice(["active", "inactive", "Active", None])
                        if a == "set_status" else None})
    reg_rows = [{"meter_id": m, "feeder_name": r["feeder_name"], "expected_interval_s": r["expected_interval_s"],
                 "status": r["status"], "disco": r["disco"], "power_unit": "kW", "energy_unit": "kWh",
                 "onboarded_at": T0, "metadata": r["metadata"]} for m, r in initial.items()]
    registry = spark.createDataFrame(reg_rows, SCHEMAS["feeder_meters"])
    ch_rows = [{**c, "changed_at": T0 + dt.timedelta(minutes=c["change_id"])} for c in changes]
    ch = spark.createDataFrame(ch_rows, SCHEMAS["meter_changes"])
    final, outcomes = REG.replay_changes(registry, ch)
    expect_reg, expect_out = fold(initial, changes)
    got_out = {r.change_id: r.outcome for r in outcomes.collect()}
    assert got_out == expect_out
    got = {r.meter_id: r for r in final.collect()}
    assert set(got) == set(expect_reg)
    for m, e in expect_reg.items():
        g = got[m]
        assert (g.feeder_name, g.expected_interval_s, g.status, g.disco) == \
            (e["feeder_name"], e["expected_interval_s"], e["status"], e["disco"]), m
        assert dict(g.metadata) == e["metadata"], m
