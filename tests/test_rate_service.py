"""The rate service source asks for open days only, in batches and as a stream."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from fxledger.sources import rate_service

START, END = dt.date(2024, 2, 27), dt.date(2024, 3, 2)
# Made-up answers: a day that answers at once, one after two failures, one without an answer
# in between, one that the service gives up, and one that it has never heard of.
ANSWERS = {
    START: [(200, "first\n")],
    dt.date(2024, 2, 28): [(500, "error"), (429, None), (200, "third")],
    dt.date(2024, 2, 29): [(None, None), (200, "")],
    dt.date(2024, 3, 1): [(404, None)],
}
EXPECTED = {
    START: (200, 1, "first\n"),
    dt.date(2024, 2, 28): (200, 3, "third"),
    dt.date(2024, 2, 29): (200, 2, ""),
    dt.date(2024, 3, 1): (404, 1, None),
    END: (None, 0, None),
}


def service(log: str):
    """Answers from the table above, and notes every request as a line of ``log``."""

    def fetch(day: dt.date, base: str, request: int):
        answers = ANSWERS.get(day, [])
        if request > len(answers):
            return None
        with open(log, "a", encoding="utf-8") as out:
            out.write(f"{day} {request} {base}\n")
        return answers[request - 1]

    return fetch


def requests(log: str) -> Counter:
    with open(log, encoding="utf-8") as lines:
        return Counter(lines)


def days(spark, progress):
    return {r["date"]: (r["status"], r["n_requests"], r["body"]) for r in rate_service.service_days(spark, START, END, progress).collect()}


def test_batches_ask_open_days_until_they_answer(spark, scratch, tmp_path):
    log, progress = str(tmp_path / "log"), f"{scratch}/progress"
    assert rate_service.catch_up(spark, START, END, service(log), progress) == 3
    assert days(spark, progress)[dt.date(2024, 2, 28)] == (500, 1, None)
    assert rate_service.catch_up(spark, START, END, service(log), progress, rounds=9) == 0
    assert days(spark, progress) == EXPECTED
    assert set(requests(log).values()) == {1}
    assert len(requests(log)) == sum(map(len, ANSWERS.values()))


def test_a_stream_goes_on_with_open_days_after_a_restart(spark, scratch, tmp_path, monkeypatch):
    log, progress = str(tmp_path / "log"), f"{scratch}/progress"

    def run():
        rate_service.start_catch_up(spark, START, END, service(log), progress, f"{scratch}/checkpoint").awaitTermination()

    run()
    first = requests(log)
    assert len(first) == 4
    real, stops = rate_service.land, []

    def stop(*args):
        stops.append(args)
        raise RuntimeError("made-up stop before anything is landed")

    monkeypatch.setattr(rate_service, "land", stop)
    try:
        run()
    except Exception as error:
        assert "made-up stop" in str(error)
    assert stops
    monkeypatch.setattr(rate_service, "land", real)
    for _ in range(4):
        run()
    assert days(spark, progress) == EXPECTED
    assert all(requests(log)[line] == 1 for line in first)
    assert os.path.isdir(f"{progress.removeprefix('file:')}/date=2024-02-28")
