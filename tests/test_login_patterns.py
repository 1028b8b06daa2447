"""Sequences of login outcomes, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from streamkit.plans import auth
from streamkit.streaming import jobs, keyed

from .test_stream_jobs import run

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("pattern", [["success"], ["failure", "success"], ["failure", "success", "failure", "failure"]])
def test_runs_of_any_pattern(spark, pattern, split):
    rng = random.Random(7)
    rows = [(rng.choice("uv"), START + timedelta(seconds=rng.randrange(3000)), rng.choice(["failure", "success", None]),
             rng.choice("ab"), rng.choice(["d", None])) for _ in range(400)]
    frame = spark.createDataFrame(rows + rows[:30], "user_id string, attempt_ts timestamp, outcome string, client_ip string, device string")
    want = []
    for user in "uv":
        seen = sorted({r for r in rows if r[0] == user}, key=lambda r: (r[1], r[3], r[4] or "", r[2] or ""))
        for i in range(len(pattern) - 1, len(seen)):
            found = seen[i - len(pattern) + 1:i + 1]
            if [r[2] for r in found] == pattern and found[-1][1] - found[0][1] < timedelta(seconds=60):
                want.append((user, found[0][1], found[-1][1], found[-1][3], found[-1][4]))
    got = [(r.user_id, r.first_ts.astimezone(timezone.utc), r.last_ts.astimezone(timezone.utc), r.client_ip, r.device)
           for r in auth.outcome_runs(frame, pattern, 60_000_000, split).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) != []


def test_an_empty_pattern_is_refused(spark, tables):
    with pytest.raises(ValueError):
        auth.login_pattern_alerts(spark, tables("sf0.001"), pattern=())


def test_patterns_on_a_stream_equal_those_of_the_whole_table(spark, tmp_path):
    rng = random.Random(8)
    schema = "user_id string, attempt_ts timestamp, client_ip string, device string, outcome string"
    # Arrival is up to 100 seconds out of order; devices differ only as text.
    rows = [(rng.choice("uv"), START + timedelta(seconds=4 * i + rng.randrange(100)), rng.choice(["1", None]), rng.choice(["7", "07", None]),
             rng.choice(["failure", "failure", "success", None])) for i in range(300)]
    end = [("end", jobs.END_OF_INPUT, None, None, None)]
    pattern = ["failure", "failure", "success"]
    run(spark, tmp_path, schema, [rows[:100], rows[95:200], rows[200:], end, end],
        lambda s, o, c: jobs.start_login_patterns(s, o, c, pattern, "2 minutes", 60_000_000))
    want = auth.outcome_runs(spark.createDataFrame(rows, schema), pattern, 60_000_000)
    got = spark.read.parquet(f"{tmp_path}/out").select(want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []


def test_many_users_are_handled_in_one_call(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "USER_GROUPS", 2)
    rng = random.Random(9)
    schema = "user_id string, attempt_ts timestamp, client_ip string, device string, outcome string"
    rows = [(f"u{rng.randrange(60)}", START + timedelta(seconds=i // 3), "1", None, rng.choice(["failure", "success"])) for i in range(900)]
    end = [("end", jobs.END_OF_INPUT, None, None, None)]
    timers = []

    def start(attempts, out, checkpoint):
        query = jobs.start_login_patterns(attempts, out, checkpoint, ["failure", "success"], "10 seconds", 60_000_000)
        query.processAllAvailable()
        timers.extend(int(s["customMetrics"]["numRegisteredTimers"]) for p in query.recentProgress for s in p["stateOperators"])
        return query

    run(spark, tmp_path, schema, [rows[:300], rows[300:], end, end], start)
    want = auth.outcome_runs(spark.createDataFrame(rows, schema), ["failure", "success"], 60_000_000)
    got = spark.read.parquet(f"{tmp_path}/out").select(want.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []
    # Timers are set for the two groups, not for each of the 60 users.
    assert 0 < max(timers) < 30
