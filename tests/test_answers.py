"""The JSON report and request answers agree with the per-user report jobs."""

import datetime as _dt
import json

import pytest
from pyspark.sql import functions as F

from vitalflow.operators import answers
from vitalflow.operators import reports as R
from vitalflow.plans import jobs, requests
from vitalflow.plans.ingested import Ingested

AS_OF = "2024-06-30 20:00:00"


def rows_by_user(df, drop=("user_id",)):
    out = {}
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.setdefault(d["user_id"], []).append({k: v for k, v in d.items() if k not in drop})
    return out


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def same_obj(got: dict, want: dict):
    assert set(got) == set(want), (sorted(got), sorted(want))
    for k, v in want.items():
        g = got[k]
        if isinstance(v, list):
            assert len(g) == len(v), k
            for gi, vi in zip(g, v):
                if isinstance(vi, dict):
                    same_obj(gi, vi)
                else:
                    assert gi == vi, (k, gi, vi)
        elif isinstance(v, dt_types):
            assert str(g).replace("T", " ") == str(v), (k, g, v)
        else:
            assert close(g, v), (k, g, v)


dt_types = (_dt.date, _dt.datetime)


@pytest.fixture(scope="module")
def ing(spark, sf001):
    return Ingested.load(spark, sf001).pinned()


def expected_reports(ing):
    def w(days):
        return R.tag_window(R.trailing_window(ing.daily, ing.raw.zones, AS_OF, days), days)

    sleep_rows = R.sleep_in_window(ing.sleep, ing.raw.zones, AS_OF, 7)
    ds = R.daily_sleep(sleep_rows).select(*R.DAILY_SLEEP_COLUMNS)
    wl = R.recent_workout_list(ing.workouts, 10)
    wm = R.weight_measurements(w(30))
    return {
        "steps": (R.steps_summary(w(7)), R.steps_breakdown(w(7)), "daily_breakdown", "date", True),
        "heart_rate": (R.heart_rate_summary(w(7)), R.heart_rate_breakdown(w(7)), "daily_breakdown", "date", True),
        "activity": (R.activity_summary(w(7)), R.activity_breakdown(w(7)), "daily_breakdown", "date", True),
        "weight": (R.weight_progress(w(30)), wm, "recent_measurements", "rank", False),
        "sleep": (R.sleep_summary(sleep_rows), ds, "daily_breakdown", "date", True),
        "workouts": (R.recent_workouts(ing.workouts, 10), wl, "recent_workouts", "rank", False),
    }


def test_reports_to_json_matches_reports(spark, ing):
    got = {(r.user_id, r.report): json.loads(r.json) for r in requests.reports_to_json(ing, AS_OF).collect()}
    n = 0
    for report, (summary, listed, list_name, order, desc) in expected_reports(ing).items():
        lists = rows_by_user(listed)
        for user, (row,) in rows_by_user(summary).items():
            want = dict(row)
            want[list_name] = sorted(lists.get(user, []), key=lambda d: d[order], reverse=desc)
            same_obj(got[(user, report)], want)
            n += 1
    assert n == len(got) and n > 50


def test_request_answers_match_windowed_reports(spark, sf001, ing):
    reqs = spark.read.parquet(f"{sf001}/health_requests.parquet")
    ans = requests.answer_requests(reqs, ing, AS_OF)
    assert ans.count() == reqs.select("request_id").distinct().count()
    ok = ans.where("status = 'ok'").collect()
    assert ok
    checked = 0
    for r in ok[:25]:
        days = [x for x in reqs.where(F.col("request_id") == r.request_id).select("days_back").first()]
        d = 7 if days[0] is None else days[0]
        if r.metric == "workouts":
            want = R.recent_workouts(ing.workouts, d).where(F.col("user_id") == r.user_id).first()
        elif r.metric == "sleep":
            want = R.sleep_summary(R.sleep_in_window(ing.sleep, ing.raw.zones, AS_OF, d)).where(F.col("user_id") == r.user_id).first()
        else:
            rows = R.tag_window(R.trailing_window(ing.daily, ing.raw.zones, AS_OF, d), d)
            fn = {"steps": R.steps_summary, "heart_rate": R.heart_rate_summary, "weight": R.weight_progress,
                  "activity": R.activity_summary}[r.metric]
            want = fn(rows).where(F.col("user_id") == r.user_id).first()
        got = json.loads(r.payload_json)
        for k, v in want.asDict().items():
            if k != "user_id":
                assert close(got[k], v), (r.request_id, r.metric, k, got[k], v)
        checked += 1
    assert checked > 5


def test_status_rules(spark, ing):
    # Made-up requests covering every status branch.
    reqs = spark.createDataFrame(
        [(1, 100030, " Steps ", 7), (2, 100030, "calories", 7), (3, 100030, "steps", 0), (4, 100030, "steps", 400),
         (5, 100030, None, 7), (6, 999999, "steps", 7), (7, 100030, "workouts", None), (7, 100030, "workouts", None)],
        "request_id bigint, user_id bigint, metric_type string, days_back int",
    )
    got = {r.request_id: (r.metric, r.status) for r in requests.answer_requests(reqs, ing, AS_OF).collect()}
    assert got[1] == ("steps", "ok")
    assert got[2][1] == "unknown_metric" and got[5][1] == "unknown_metric"
    assert got[3][1] == "bad_days" and got[4][1] == "bad_days"
    assert got[6][1] == "no_data"
    assert got[7] == ("workouts", "ok") and len(got) == 7


def test_jobs_read_only_what_the_answers_need(spark, sf001, ing):
    reqs, replies = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("health_requests", "model_replies"))
    pairs = (
        (jobs.answer_requests(spark, sf001), requests.answer_requests(reqs, ing), "request_id", "payload_json"),
        (jobs.answer_tool_calls(spark, sf001), requests.answer_tool_calls(replies, ing), "message_id", "payload_json"),
        (jobs.reports_to_json(spark, sf001), requests.reports_to_json(ing), "report", "json"),
    )
    for got, want, key, payload in pairs:
        rows = [{(r["user_id"], r[key]): r for r in df.collect()} for df in (got, want)]
        assert rows[0].keys() == rows[1].keys() and rows[0]
        for k, r in rows[0].items():
            assert (r[payload] is None) == (rows[1][k][payload] is None), k
            if r[payload]:
                same_obj(json.loads(r[payload]), json.loads(rows[1][k][payload]))
    one = reqs.where("user_id = 1").limit(5)
    near = jobs._for_asks(spark, sf001, requests.request_status(one).where("_status is null"), AS_OF, "local")
    assert {r.user_id for r in near.daily.select("user_id").distinct().collect()} <= {1}
