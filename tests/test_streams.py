"""Streaming jobs across stops and restarts, on made-up inputs.

Every request, price and ticker line here is made up for the tests.  Each
stream runs with an available-now trigger, is stopped, gets new files and is
started again from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tickerlake.operators.asof import request_overviews
from tickerlake.schemas import COMPANY_SCHEMA, PRICE_SCHEMA, REQUEST_SCHEMA
from tickerlake.sources.price_store import load_price_table, read_price_store
from tickerlake.streaming import request_streams
from tickerlake.streaming.ingest_stream import start_ticker_ingest
from tickerlake.streaming.overview_stream import start_live_overview
from tickerlake.streaming.request_streams import (
    read_clean_requests,
    read_request_answers,
    read_request_counts,
    release_open_hours,
    start_request_counts,
    start_request_counts_any_order,
    start_request_dedup,
    start_request_overviews,
)

T0 = dt.datetime(2024, 3, 4, 10, 0)


def request(i, minutes, symbol, logged_after=5):
    at = T0 + dt.timedelta(minutes=minutes)
    return (i, at, at + dt.timedelta(seconds=logged_after), symbol, dt.date(2024, 2, 3))


def drop(spark, rows, schema, folder, name):
    """Write one Parquet file, then publish it into a watched folder in one rename."""
    staged = os.path.join(os.path.dirname(folder), f"staged-{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staged)
    part = next(p for p in os.listdir(staged) if p.startswith("part-") and p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def test_request_dedup_and_answers_survive_restarts(spark, scratch):
    watch = os.path.join(scratch, "log")
    first = [request(1, 0, "AAA"), request(2, 1, None), request(3, 2, "BBB"), request(1, 0, "AAA")]
    second = [request(3, 2, "BBB"), request(4, 3, "AAA"), request(1, 0, "AAA")]
    prices = spark.createDataFrame(
        [
            ("AAA", dt.date(2024, 1, 2), 10.0, 10.0, 0.0, 0.0, 100, 2024, 1, 2),
            ("AAA", dt.date(2024, 2, 2), 12.0, 10.0, 2.0, 20.0, 301, 2024, 2, 2),
            ("AAA", dt.date(2024, 2, 3), 99.0, 12.0, 87.0, 725.0, 1, 2024, 2, 3),
        ],
        PRICE_SCHEMA,
    )
    clean, answers = os.path.join(scratch, "clean"), os.path.join(scratch, "answers")
    for name, rows in (("a", first), ("b", second)):
        drop(spark, rows, REQUEST_SCHEMA, watch, name)
        start_request_dedup(
            spark, watch, clean, checkpoint_path=os.path.join(scratch, "ck1"), available_now=True
        ).awaitTermination()
        start_request_overviews(
            spark, watch, prices, answers, checkpoint_path=os.path.join(scratch, "ck2"), available_now=True
        ).awaitTermination()
    ids = sorted(r["request_id"] for r in read_clean_requests(spark, clean).collect())
    assert ids == [1, 2, 3, 4]
    got = {r["request_id"]: tuple(r)[1:] for r in read_request_answers(spark, answers).collect()}
    assert got == {
        1: ("AAA", 10.0, 12.0, 200),
        3: ("BBB", None, None, None),
        4: ("AAA", 10.0, 12.0, 200),
    }


def test_hourly_counts_emit_closed_hours_once(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "counts")
    rows = [
        request(1, 0, "AAA"),
        request(2, 10, None),
        request(3, 20, "BBB", logged_after=7200),
        request(1, 0, "AAA"),
        request(4, 70, "AAA"),
    ]
    drop(spark, rows, REQUEST_SCHEMA, watch, "a")
    later = [request(5, 60 * 5, "AAA")]
    ck = os.path.join(scratch, "ck")
    start_request_counts(spark, watch, out, checkpoint_path=ck, available_now=True).awaitTermination()
    drop(spark, later, REQUEST_SCHEMA, watch, "b")
    start_request_counts(spark, watch, out, checkpoint_path=ck, available_now=True).awaitTermination()
    got = sorted((r["hour_start"], r["kind"], r["requests"]) for r in spark.read.parquet(out).collect())
    assert got == [
        (dt.datetime(2024, 3, 4, 10), "all", 1),
        (dt.datetime(2024, 3, 4, 10), "single", 1),
        (dt.datetime(2024, 3, 4, 11), "single", 1),
    ]


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_ticker_ingest_stream_across_restarts(spark, scratch):
    store = os.path.join(scratch, "store")
    base = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 2), 10.0, 10.0, 0.0, 0.0, 100, 2024, 1, 2)], PRICE_SCHEMA
    )
    load_price_table(base, store)
    watch = os.path.join(scratch, "inbound")
    arrivals = spark.createDataFrame(
        [("d1/a.psv", T0), ("d1/bad.psv", T0 + dt.timedelta(hours=1)), ("d2/b.psv", T0 + dt.timedelta(hours=2))],
        "file_name string, received_at timestamp",
    )
    kwargs = dict(
        checkpoint_path=os.path.join(scratch, "ck"),
        quarantine_path=os.path.join(scratch, "quarantine"),
        log_path=os.path.join(scratch, "log"),
        arrivals=arrivals,
        files_per_batch=1,
        available_now=True,
    )
    write_text(os.path.join(watch, "d1", "a.psv"), ["AAA|2024-01-02|11.0|10.0|1.0|10.0|5", "BBB|2024-01-03|1.5|1.5|0|0|7"])
    write_text(os.path.join(watch, "d1", "bad.psv"), ["AAA|2024-01-04|1|1|0|0|1", "AAA|2024-1-5|1|1|0|0|1"])
    start_ticker_ingest(spark, watch, store, **kwargs).awaitTermination()
    write_text(os.path.join(watch, "d2", "b.psv"), ["AAA|2024-01-02|12.0|10.0|2.0|20.0|6\r"])
    start_ticker_ingest(spark, watch, store, **kwargs).awaitTermination()
    start_ticker_ingest(spark, watch, store, **kwargs).awaitTermination()
    got = {(r["symbol"], r["recorded_date"].day): (r["value"], r["share_volume"]) for r in read_price_store(spark, store).collect()}
    assert got == {("AAA", 2): (12.0, 6), ("BBB", 3): (1.5, 7)}
    quarantine = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in quarantine.collect()) == [
        ("d1/bad.psv", 1, None),
        ("d1/bad.psv", 2, "date"),
    ]
    log = spark.read.parquet(os.path.join(scratch, "log"))
    assert log.count() == 3 and log.where(F.col("accepted")).count() == 2


def test_live_overview_equals_batch_result(spark, scratch):
    watch, out = os.path.join(scratch, "prices"), os.path.join(scratch, "overview")
    companies = spark.createDataFrame([("AAA", "Alpha", None), ("AAA", "Beta", None)], COMPANY_SCHEMA)
    rows = [
        ("AAA", dt.date(2024, 1, d), float(d), float(d), 0.0, 0.0, 10 * d, 2024, 1, d) for d in range(2, 30)
    ] + [("ZZZ", dt.date(2024, 1, 2), 1.0, 1.0, 0.0, 0.0, 1, 2024, 1, 2)]
    ck = os.path.join(scratch, "ck")
    for name, part in (("a", rows[::2]), ("b", rows[1::2])):
        drop(spark, part, PRICE_SCHEMA, watch, name)
        start_live_overview(
            spark, watch, companies, out, as_of=dt.date(2024, 2, 10), checkpoint_path=ck, available_now=True
        ).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [("AAA", "Beta", 2.0, 10.0, 60)]


def test_any_order_counts_are_exact_for_shuffled_logs(spark, scratch):
    watch, out, ck = os.path.join(scratch, "log"), os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    first = [request(4, 70, "AAA"), request(1, 0, "AAA"), request(3, 20, "BBB", logged_after=7200)]
    second = [request(2, 10, None), request(1, 0, "AAA"), request(6, 65, None), request(5, 5, "CCC")]
    for name, rows in (("a", first), ("b", second)):
        drop(spark, rows, REQUEST_SCHEMA, watch, name)
        start_request_counts_any_order(spark, watch, out, checkpoint_path=ck, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_request_counts(spark, out).collect())
    assert got == [
        (dt.datetime(2024, 3, 4, 10), "all", 1),
        (dt.datetime(2024, 3, 4, 10), "single", 2),
        (dt.datetime(2024, 3, 4, 11), "all", 1),
        (dt.datetime(2024, 3, 4, 11), "single", 1),
    ]


def test_hourly_counts_correct_an_emitted_hour_and_release_the_last(spark, scratch):
    watch, out, ck = os.path.join(scratch, "log"), os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    seen = []
    for name, rows in (
        ("a", [request(1, 0, "AAA"), request(2, 60 * 5, "AAA")]),
        ("b", [request(3, 10, "BBB"), request(1, 0, "AAA"), request(4, 20, "BBB", logged_after=7200)]),
    ):
        drop(spark, rows, REQUEST_SCHEMA, watch, name)
        start_request_counts(spark, watch, out, checkpoint_path=ck, available_now=True).awaitTermination()
        seen.append([tuple(r) for r in read_request_counts(spark, out).collect()])
    ten, three = dt.datetime(2024, 3, 4, 10), dt.datetime(2024, 3, 4, 15)
    assert seen == [[(ten, "single", 1)], [(ten, "single", 2)]]
    for _ in range(2):
        release_open_hours(spark, out)
        assert sorted(tuple(r) for r in read_request_counts(spark, out).collect()) == [(ten, "single", 2), (three, "single", 1)]


def test_small_files_share_a_micro_batch(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "counts")
    for i in range(4):
        drop(spark, [request(i, 10 * i, "AAA")], REQUEST_SCHEMA, watch, f"part-{i}")
    for files, batches in ((None, 1), (2, 2)):
        query = start_request_counts(
            spark, watch, f"{out}-{files}", checkpoint_path=f"{out}-{files}-ck", files_per_batch=files, available_now=True
        )
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == batches
        release_open_hours(spark, f"{out}-{files}")
        assert [tuple(r) for r in read_request_counts(spark, f"{out}-{files}").collect()] == [(T0, "single", 4)]


def test_answers_of_a_small_micro_batch_make_one_file(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "answers")
    drop(spark, [request(i, i, f"S{i}") for i in range(40)], REQUEST_SCHEMA, watch, "a")
    prices = spark.createDataFrame([], PRICE_SCHEMA)
    start_request_overviews(
        spark, watch, prices, out, checkpoint_path=os.path.join(scratch, "ck"), available_now=True
    ).awaitTermination()
    assert read_request_answers(spark, out).count() == 40
    assert len([f for f in os.listdir(os.path.join(out, "batch_id=0")) if f.endswith(".parquet")]) == 1


def test_many_ticker_files_share_a_micro_batch(spark, scratch):
    watch, store = os.path.join(scratch, "inbound"), os.path.join(scratch, "store")
    for i in range(60):
        write_text(os.path.join(watch, f"{i}.psv"), [f"S{i}|2024-01-02|11.0|10.0|1.0|10.0|5"])
    paths = {name: os.path.join(scratch, name) for name in ("checkpoint_path", "quarantine_path", "log_path")}
    query = start_ticker_ingest(spark, watch, store, available_now=True, **paths)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]][1:] == []
    assert read_price_store(spark, store).count() == 60


def test_counts_in_any_order_take_small_files_together(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "counts")
    for i in (2, 0, 1):
        drop(spark, [request(i, 70 * i, None), request(0, 0, None)], REQUEST_SCHEMA, watch, f"part-{i}")
    query = start_request_counts_any_order(spark, watch, out, checkpoint_path=f"{out}-ck", available_now=True)
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [6]
    assert sorted(r["requests"] for r in read_request_counts(spark, out).collect()) == [1, 1, 1]


def test_state_of_the_counts_grows_with_hours_not_requests(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "counts")
    for name, ids in (("a", range(400)), ("b", range(200, 600))):
        drop(spark, [request(i, i % 60, "AAA") for i in ids], REQUEST_SCHEMA, watch, name)
        query = start_request_counts_any_order(spark, watch, out, checkpoint_path=f"{out}-ck", available_now=True)
        query.awaitTermination()
        held = [s["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"] for s in p["stateOperators"]]
        assert 0 < sum(held) <= 8
    assert [tuple(r) for r in read_request_counts(spark, out).collect()] == [(T0, "single", 600)]


def test_request_ids_are_kept_on_disk(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "clean")
    drop(spark, [request(1, 0, "AAA"), request(1, 0, "AAA")], REQUEST_SCHEMA, watch, "a")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    query = start_request_dedup(spark, watch, out, checkpoint_path=f"{out}-ck", available_now=True)
    query.awaitTermination()
    state = next(p for p in query.recentProgress if p["numInputRows"])["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert spark.conf.get(provider, None) == before
    assert read_clean_requests(spark, out).count() == 1


def test_a_micro_batch_is_computed_once_for_its_answers(spark, scratch, monkeypatch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "answers")
    drop(spark, [request(i, i, f"S{i}") for i in range(400)], REQUEST_SCHEMA, watch, "a")
    stored = spark.sparkContext._jsc.sc().getRDDStorageInfo
    earlier, seen = {info.id() for info in stored()}, []

    def answer(batch, prices, **options):
        seen.extend((i.numCachedPartitions(), i.numPartitions()) for i in stored() if i.id() not in earlier)
        seen.append(batch.columns)
        return request_overviews(batch, prices, **options)

    monkeypatch.setattr(request_streams, "request_overviews", answer)
    start_request_overviews(
        spark, watch, spark.createDataFrame([], PRICE_SCHEMA), out, checkpoint_path=f"{out}-ck", available_now=True
    ).awaitTermination()
    # All of the batch is in the cache before it is read several times at once, and no column that no answer needs.
    assert seen == [(8, 8), ["request_id", "symbol", "start", "batch_id"]]
    assert read_request_answers(spark, out).count() == 400


def test_answers_to_requests_with_missing_values(spark, scratch):
    watch, out = os.path.join(scratch, "log"), os.path.join(scratch, "answers")
    prices = spark.createDataFrame(
        [
            ("AAA", dt.date(2024, 1, 2), 10.0, 10.0, 0.0, 0.0, 100, 2024, 1, 2),
            ("AAA", dt.date(2024, 1, 3), None, None, None, None, None, 2024, 1, 3),
        ],
        PRICE_SCHEMA,
    )
    no_id, no_start, empty = request(None, 0, "AAA"), (*request(2, 0, "AAA")[:4], None), request(3, 0, "")
    drop(spark, [no_id, no_id, no_start, no_start, empty, request(4, 0, None)], REQUEST_SCHEMA, watch, "a")
    for _ in range(2):
        start_request_overviews(spark, watch, prices, out, checkpoint_path=f"{out}-ck", available_now=True).awaitTermination()
        drop(spark, [no_id, no_start], REQUEST_SCHEMA, watch, "b")
    got = {tuple(r) for r in read_request_answers(spark, out).collect()}
    assert got == {(None, "AAA", 10.0, 10.0, 100), (2, "AAA", None, None, None), (3, "", None, None, None)}
    assert read_request_answers(spark, out).count() == 3
