"""Checks over snapshot and run history, on small hand-built histories (all values made up)."""

import datetime as dt

from dbvitals import schemas
from dbvitals.operators import reports, trends
from tests.builders import statement, statements_df, table

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 11, 1)


def test_statement_regressions_compares_last_two_intervals(spark):
    rows = []
    # q_slow: 10 calls per interval at 10 ms, then 10 calls at 30 ms.
    for i, (calls, total) in enumerate([(10, 100), (20, 200), (30, 500)]):
        rows.append(statement(1, "q_slow", calls, total, snapshot_at=T0 + i * DAY, queryid=1))
    # q_flat: steady 10 ms per call.
    for i, (calls, total) in enumerate([(10, 100), (20, 200), (30, 300)]):
        rows.append(statement(1, "q_flat", calls, total, snapshot_at=T0 + i * DAY, queryid=2))
    # q_reset: a restart between the last two snapshots; the new value is the interval.
    for i, (calls, total) in enumerate([(10, 100), (20, 200), (10, 1000)]):
        rows.append(statement(1, "q_reset", calls, total, snapshot_at=T0 + i * DAY, queryid=3))
    # q_few: too few calls in the newest interval.
    for i, (calls, total) in enumerate([(10, 100), (20, 200), (22, 400)]):
        rows.append(statement(1, "q_few", calls, total, snapshot_at=T0 + i * DAY, queryid=4))
    got = {r["query"]: r for r in trends.statement_regressions(statements_df(spark, rows)).collect()}
    assert set(got) == {"q_slow", "q_reset"}
    assert abs(got["q_slow"]["slowdown"] - 3.0) < 1e-9
    assert abs(got["q_reset"]["slowdown"] - 10.0) < 1e-9
    assert got["q_slow"]["prior_calls"] == 10 and got["q_slow"]["recent_calls"] == 10


def _log(spark, entries):
    rows = []
    for run, inst, log_id, check, finding, sev in entries:
        rows.append({"log_id": log_id, "run_id": run, "instance_id": inst, "check_name": check,
                     "severity": sev, "finding": finding, "recommendation": "r",
                     "checked_at": dt.datetime(2026, 11, 1)})
    return table(spark, schemas.FINDING_LOG, rows)


def test_recurring_findings_streaks(spark):
    runs = [f"run-2026110{i}" for i in range(1, 7)]
    entries = []
    for pos, run in enumerate(runs):
        entries.append((run, 1, 1, "cache_hit_ratio", "same", "WARN"))           # every run
        if pos != 1:
            entries.append((run, 1, 2, "unused_index", "since third run", "WARN"))  # gap in run 2
        if pos != 4:
            entries.append((run, 1, 3, "high_seq_scan", "broken streak", "WARN"))
        entries.append((run, 1, 1, "cache_hit_ratio", "same", "WARN"))           # a repeated copy
    entries += [(r, 2, 1, "cache_hit_ratio", "short history", "OK") for r in runs[:3]]
    got = {r["finding"]: r for r in reports.recurring_findings(_log(spark, entries)).collect()}
    assert set(got) == {"same", "since third run"}
    assert got["same"]["streak"] == 6 and got["same"]["first_run_id"] == runs[0]
    assert got["since third run"]["streak"] == 4 and got["since third run"]["first_run_id"] == runs[2]


def test_new_and_resolved_between_last_two_runs(spark):
    entries = [("run-1", 1, 1, "a", "gone", "WARN"), ("run-1", 1, 2, "b", "kept", "OK"),
               ("run-2", 1, 1, "b", "kept", "OK"), ("run-2", 1, 2, "c", "new one", "WARN"),
               ("run-2", 1, 3, "c", "new one", "CRITICAL"), ("run-0", 1, 1, "z", "older", "OK"),
               ("run-1", 2, 1, "a", "single run", "OK")]
    got = {(r["instance_id"], r["finding"]): r for r in
           reports.new_and_resolved_findings(_log(spark, entries)).collect()}
    assert set(got) == {(1, "gone"), (1, "new one")}
    assert got[(1, "gone")]["change"] == "resolved" and got[(1, "gone")]["run_id"] == "run-1"
    assert got[(1, "new one")]["change"] == "new" and got[(1, "new one")]["severity"] == "CRITICAL"
