"""Rate stream: newest revision per date survives restarts, replays and stale arrivals."""

import datetime as dt
import json

import pytest

from fxledger.schema import RATE_MESSAGES_SCHEMA
from fxledger.sources import messages
from fxledger.streaming import rates as rate_stream
from tests.compare import diff


def _msg(day, seq, rates, minute, base="USD", key=None, payload_date=True):
    doc = {"base": base, "rates": rates}
    if payload_date:
        doc["date"] = day
    return (key if key is not None else day, json.dumps(doc), seq, dt.datetime(2024, 1, 1, 0, minute))


# Made-up deliveries, in arrival order.  Day 2's newest revision (seq 5) drops GBP
# and arrives before a stale one (seq 4); seq 2 is delivered twice.
BATCHES = [
    [_msg("2024-01-01", 1, {"EUR": 2.0, "GBP": 1.6}, 1), _msg("2024-01-01", 2, {"EUR": 0.9, "GBP": 0.8}, 2)],
    [_msg("2024-01-02", 5, {"EUR": 0.91}, 3), _msg("2024-01-02", 4, {"EUR": 1.8, "GBP": 1.6}, 4)],
    [_msg("2024-01-01", 2, {"EUR": 0.9, "GBP": 0.8}, 5), ("2024-01-03", "not json", 6, dt.datetime(2024, 1, 1, 0, 6))],
    [_msg("2024-01-03", 7, {"EUR": 0.92}, 7, payload_date=False), _msg("2024-01-03", 8, {"EUR": 0.93}, 8, key="2024-01-09")],
]


def _deliver(spark, folder, batch):
    spark.createDataFrame(batch, RATE_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _drain(spark, topic, landing, checkpoint):
    q = rate_stream.start_landing(
        rate_stream.read_message_stream(spark, topic, max_files_per_trigger=1), landing, checkpoint
    )
    q.awaitTermination()
    assert q.exception() is None


def test_landing_keeps_newest_revision_across_restarts(spark, scratch):
    topic, landing, ckpt = f"{scratch}/topic", f"{scratch}/landing", f"{scratch}/ckpt"
    for batch in BATCHES[:2]:
        _deliver(spark, topic, batch)
    _drain(spark, topic, landing, ckpt)
    for batch in BATCHES[2:]:
        _deliver(spark, topic, batch)
    _drain(spark, topic, landing, ckpt)
    # Replaying the first delivery must not replace the newer revision.
    _deliver(spark, topic, BATCHES[0][:1])
    _drain(spark, topic, landing, ckpt)
    landed = {str(r["date"]): r["seq"] for r in rate_stream.read_landing(spark, landing).collect()}
    assert landed == {"2024-01-01": 2, "2024-01-02": 5, "2024-01-03": 8}

    all_msgs = spark.createDataFrame([m for b in BATCHES for m in b], RATE_MESSAGES_SCHEMA)
    batch = rate_stream.latest_revisions(rate_stream.decode_with_value(all_msgs))
    got = [tuple(r) for r in rate_stream.read_landing(spark, landing).collect()]
    assert not diff(got, [tuple(r) for r in batch.select("date", "seq", "base", "value").collect()])

    table = {(str(r["date"]), r["currency"]): r["rate"] for r in rate_stream.stream_rate_table(rate_stream.read_landing(spark, landing)).collect()}
    assert ("2024-01-02", "GBP") not in table
    assert table[("2024-01-02", "USD")] == 1.0


def test_decode_and_flatten(spark):
    msgs = spark.createDataFrame([m for b in BATCHES for m in b], RATE_MESSAGES_SCHEMA)
    decoded = messages.decode_messages(msgs)
    assert decoded.count() == 7
    flat = messages.flatten_revisions(decoded)
    seqs = [r["seq"] for r in flat.where("currency = 'EUR'").collect()]
    assert sorted(seqs) == [1, 2, 4, 5, 8]


def test_published_messages_rebuild_the_rate_table(spark, scratch):
    from fxledger.operators import rates
    from tests.rows import objects, rate_doc

    objs = objects(
        spark,
        [
            ("exchange_rates/2024-01-01.json", rate_doc({"EUR": 0.9, "JPY": 150}, day="2024-01-01")),
            ("exchange_rates/2024-01-02.json", rate_doc({"EUR": 0.91}, day="2023-12-31")),
        ],
    )
    table = rates.rate_table(objs)
    rate_stream.write_messages(rate_stream.publish_rate_documents(table), f"{scratch}/topic")
    published = spark.read.schema("key string, value string").json(f"{scratch}/topic")
    as_messages = published.selectExpr("key", "value", "CAST(0 AS BIGINT) AS seq", "CAST(NULL AS TIMESTAMP_NTZ) AS ts")
    decoded = messages.decode_messages(as_messages)
    rebuilt = [tuple(r) for r in rates.flatten_rates(decoded.selectExpr("date", "named_struct('base', base, 'rates', rates) AS doc")).collect()]
    assert not diff(rebuilt, [tuple(r) for r in table.collect()])


def test_landing_recovers_from_a_failed_batch(spark, scratch, monkeypatch):
    topic, landing, ckpt = f"{scratch}/topic", f"{scratch}/landing", f"{scratch}/ckpt"
    for batch in BATCHES:
        _deliver(spark, topic, batch)
    real_merge = rate_stream.merge_batch
    calls = {"n": 0}

    def failing_merge(batch, root):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure while merging a batch")
        real_merge(batch, root)

    monkeypatch.setattr(rate_stream, "merge_batch", failing_merge)
    q = rate_stream.start_landing(rate_stream.read_message_stream(spark, topic, max_files_per_trigger=1), landing, ckpt)
    with pytest.raises(Exception):
        q.awaitTermination()
    monkeypatch.setattr(rate_stream, "merge_batch", real_merge)
    _drain(spark, topic, landing, ckpt)
    landed = {str(r["date"]): r["seq"] for r in rate_stream.read_landing(spark, landing).collect()}
    assert landed == {"2024-01-01": 2, "2024-01-02": 5, "2024-01-03": 8}


def test_landing_survives_a_stop_during_a_write(spark, scratch):
    """A batch's files written without the batch being recorded are written again."""
    topic, landing, ckpt = f"{scratch}/topic", f"{scratch}/landing", f"{scratch}/ckpt"
    _deliver(spark, topic, BATCHES[0])
    _drain(spark, topic, landing, ckpt)
    before = {r["date"] for r in rate_stream.read_landing(spark, landing).collect()}
    for batch in BATCHES[1:]:
        _deliver(spark, topic, batch)
        rate_stream.merge_batch(spark.createDataFrame(batch, RATE_MESSAGES_SCHEMA), landing)
        assert before <= {r["date"] for r in rate_stream.read_landing(spark, landing).collect()}
    _drain(spark, topic, landing, ckpt)
    landed = {str(r["date"]): r["seq"] for r in rate_stream.read_landing(spark, landing).collect()}
    assert landed == {"2024-01-01": 2, "2024-01-02": 5, "2024-01-03": 8}
