"""Streams stopped and restarted part-way give the batch jobs' results."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming.listener import StreamingQueryListener

from quarry.plans import baskets as BP
from quarry.plans import reviews as RP
from quarry.plans import trips as TP
from quarry.session import job_folder
from quarry.streaming import baskets as SB
from quarry.streaming import reviews as SR
from quarry.streaming import trips as ST


def chunk_files(data_dir, table, order, parts=4):
    """The table cut into ``parts`` files in ``order`` (None: as stored), plus an empty source folder."""
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    t = t.sort_by(order) if order else t
    stage = tempfile.mkdtemp(prefix="quarry-chunks-", dir="/tmp")
    step = -(-t.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(stage, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        files.append(path)
    return files, tempfile.mkdtemp(prefix="quarry-src-", dir="/tmp")


def arrive(files, src):
    for f in files:
        os.link(f, os.path.join(src, os.path.basename(f)))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def folder(spark):
    return tempfile.mkdtemp(prefix="quarry-stream-", dir="/tmp")


def test_clean_stream_restart(spark, odd, folder):
    files, src = chunk_files(odd, "trips", "ingest_ts")
    arrive(files[:2], src)
    ST.clean_stream(spark, src, folder, max_files=1)
    arrive(files[2:], src)
    ST.clean_stream(spark, src, folder, max_files=1)
    ST.clean_stream(spark, src, folder, max_files=1)
    valid, quarantine = ST.clean_results(spark, folder)
    assert rows(valid) == rows(TP.trips_valid(spark, odd))
    assert rows(quarantine) == rows(TP.trip_quarantine(spark, odd))


def test_hourly_stream_restart(spark, odd, folder):
    files, src = chunk_files(odd, "trips", "ingest_ts", parts=3)
    arrive(files[:1], src)
    ST.hourly_stream(spark, src, folder, max_files=1, disorder="0 seconds")
    arrive(files[1:], src)
    ST.hourly_stream(spark, src, folder, max_files=2, disorder="0 seconds")
    got = {r["window_start"]: r for r in ST.hourly_results(spark, folder).collect()}
    trips = TP.typed_trips(spark, odd).collect()
    raw = {r["trip_id"]: r for r in spark.read.parquet(os.path.join(odd, "trips.parquet")).collect()}
    expect = {}
    from datetime import timedelta
    for t in trips:
        if t["pickup_ts"] is None:
            continue
        w = t["pickup_ts"].replace(minute=0, second=0, microsecond=0)
        ingest = raw[t["trip_id"]]["ingest_ts"]
        late = ingest is not None and ingest > w + timedelta(hours=3)
        e = expect.setdefault(w, [0, 0.0, 0, 0])
        if late:
            e[3] += 1
        else:
            e[0] += 1
            if t["trip_distance"] is not None:
                e[1] += t["trip_distance"]
                e[2] += 1
    assert set(got) == set(expect)
    for w, (n, s, c, n_late) in expect.items():
        assert got[w]["n"] == n and got[w]["n_late"] == n_late
        if c:
            assert abs(got[w]["mean_distance"] - s / c) < 1e-9
    closed = {r["window_start"]: r for r in ST.closed_windows(spark, folder).collect()}
    assert 0 < len(closed) <= len(got)
    emitted = ST.emitted_windows(spark, folder).collect()
    # Each closed window is emitted exactly once, with its final on-time figures.
    assert sorted(r["window_start"] for r in emitted) == sorted(closed)
    for r in emitted:
        assert r["n"] == closed[r["window_start"]]["n"]


def test_hourly_stream_looks_up_each_trip_once(spark, sf0001, folder):
    updated = []

    class Progress(StreamingQueryListener):
        def onQueryStarted(self, event): pass
        def onQueryTerminated(self, event): updated.append(None)
        def onQueryProgress(self, event): updated.extend(o.numRowsUpdated for o in event.progress.stateOperators)

    listener = Progress()
    spark.streams.addListener(listener)
    try:
        ST.hourly_stream(spark, os.path.join(sf0001, "trips.parquet"), folder)
        for _ in range(100):
            if None in updated:
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert sum(n or 0 for n in updated) == spark.read.parquet(os.path.join(sf0001, "trips.parquet")).select("trip_id").distinct().count()


def test_no_emitted_window_changes_in_a_feed_without_order(spark, sf0001, folder):
    files, src = chunk_files(sf0001, "trips", None, parts=3)
    arrive(files[::-1][:2], src)
    ST.hourly_stream(spark, src, folder, max_files=1)
    assert ST.emitted_windows(spark, folder).count() == 0
    arrive(files[::-1][2:], src)
    ST.hourly_stream(spark, src, folder, max_files=1)
    for _ in range(2):  # ending a feed twice changes nothing
        ST.end_feed(spark, folder)
        assert rows(ST.emitted_windows(spark, folder)) == rows(ST.hourly_results(spark, folder))
    assert rows(ST.emitted_windows(spark, folder).drop("mean_distance")) == rows(ST.trips_stream_hourly_counts(spark, sf0001).drop("mean_distance"))


def test_another_session_resumes_in_the_same_folder(spark):
    given = tempfile.mkdtemp(prefix="quarry-ckpt-", dir="/tmp")
    before, found = spark.sparkContext.getCheckpointDir().rpartition("/")[0], []
    for _ in range(2):  # each new session sets the folder it is configured with
        spark.sparkContext.setCheckpointDir(given)
        found.append(job_folder(spark, "job", "input"))
    spark.sparkContext.setCheckpointDir(before)
    assert found[0] == found[1] and given in found[0]


def test_basket_stream_restart(spark, odd, folder):
    files, src = chunk_files(odd, "basket_lines", "placed_ts")
    arrive(files[:3], src)
    SB.product_count_stream(spark, src, folder, max_files=2)
    arrive(files[3:], src)
    SB.product_count_stream(spark, src, folder, max_files=2)
    expect = BP.product_counts(spark, odd)
    assert rows(SB.product_count_results(spark, folder)) == rows(expect)


def test_classify_stream_restart(spark, odd, folder):
    files, src = chunk_files(odd, "reviews", "line_no", parts=3)
    model = RP.train_model(spark, odd)
    ids = spark.read.parquet(os.path.join(odd, "review_labels.parquet")).select("review_id").distinct()
    arrive(files[:1], src)
    SR.classify_stream(spark, src, folder, model, ids, max_files=1)
    arrive(files[1:], src)
    SR.classify_stream(spark, src, folder, model, ids, max_files=1)
    assert rows(SR.current_predictions(spark, folder)) == rows(RP.nb_classify(spark, odd))


def test_term_count_stream_restart(spark, odd, folder):
    rfiles, rsrc = chunk_files(odd, "reviews", "line_no", parts=3)
    lfiles, lsrc = chunk_files(odd, "review_labels", "line_no", parts=3)
    arrive(rfiles[:2], rsrc)
    arrive(lfiles[:1], lsrc)
    SR.term_count_stream(spark, rsrc, lsrc, folder, max_files=1)
    arrive(rfiles[2:], rsrc)
    arrive(lfiles[1:], lsrc)
    SR.term_count_stream(spark, rsrc, lsrc, folder, max_files=1)
    assert rows(SR.live_term_counts(spark, folder)) == rows(RP.term_counts(spark, odd))
    lines = {(r["head"], r["label"]): r["lines"] for r in SR.live_class_lines(spark, folder).collect()}
    priors = {(r["head"], r["label"]): r["prior"] for r in RP.class_priors(spark, odd).collect()}
    total = sum(v for (h, _), v in lines.items() if h == "veracity")
    for k, p in priors.items():
        assert abs(lines.get(k, 0) / total - p) < 1e-12


def test_term_counts_need_no_call_for_each_review(spark, sf0001, folder, monkeypatch):
    def refuse(*_):
        raise AssertionError("a Python call for each review")

    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", refuse)
    SR.term_count_stream(spark, os.path.join(sf0001, "reviews.parquet"), os.path.join(sf0001, "review_labels.parquet"), folder)
    assert rows(SR.live_term_counts(spark, folder)) == rows(RP.term_counts(spark, sf0001))
