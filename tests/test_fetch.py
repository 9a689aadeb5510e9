import pytest

from feedkiln.sources import fetch
from feedkiln.sources.fetch import fetch_reports, with_retries


def test_two_failures_then_success_uses_three_attempts():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise ConnectionError("made-up transient failure for the test")
        return "{}"

    assert with_retries(flaky, sleep=waits.append) == ("{}", 3)
    assert waits == [2.0, 4.0]


def test_three_failures_fail_the_request():
    def broken():
        raise ConnectionError("made-up permanent failure for the test")

    with pytest.raises(ConnectionError):
        with_retries(broken, sleep=lambda s: None)


def test_fetch_returns_one_response_per_request(spark):
    requests = spark.createDataFrame(
        [("v1", "report-timebased", "2024-01-01", "2024-01-31", "a"),
         ("v2", "report-devicetype", "2024-01-01", "2024-01-31", "b")],
        "video_id string, report string, start_date string, end_date string, ctx string")
    out = fetch_reports(requests, lambda row: '{"rows": [], "k": "%s"}' % row["ctx"],
                        partitions=2, max_pause=0)
    got = {r["video_id"]: (r["payload"], r["attempts"]) for r in out.collect()}
    assert got == {"v1": ('{"rows": [], "k": "a"}', 1), "v2": ('{"rows": [], "k": "b"}', 1)}


def test_resumed_fetch_repeats_no_stored_request(spark, tmp_path):
    calls, store = tmp_path / "calls", str(tmp_path / "store")
    calls.mkdir()
    seeds = spark.createDataFrame([(f"v{i}",) for i in range(30)], "youtube_id string")
    requests = fetch.report_requests(seeds, "2024-01-01", "2024-01-31")

    def service(down):
        def ask(row):
            with open(calls / f"{row['video_id']} {row['report']}", "a") as log:
                log.write("x")
            if row["video_id"] in down:
                raise OSError("no answer")
            return "{}"
        return ask

    def run(down):
        return fetch.resume_fetch(requests, service(down), store, 3, batch_requests=20, waits=(0,), max_pause=0)

    assert run({"v3", "v7"}).where("payload is null").count() == 4
    done = run({"v7"})
    assert {(r.video_id, r.attempt) for r in done.where("attempt is null or attempt = 2").collect()} == {
        ("v3", 2), ("v7", None)}
    made = {log.name: len(log.read_text()) for log in calls.iterdir()}
    assert {name.split()[0]: n for name, n in made.items() if n > 1} == {"v3": 4, "v7": 6}
    progress = [tuple(r) for r in fetch.fetch_progress(requests, store).orderBy("attempt").collect()]
    assert progress == [(1, 60, 68, 56, False), (2, 4, 8, 2, False)]
    run(set())
    assert fetch.fetch_progress(requests, store).where("complete").count() == 1
    run(set())
    assert sum(len(log.read_text()) for log in calls.iterdir()) == 68 + 8 + 2
