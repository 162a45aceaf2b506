"""Incremental jobs survive stops and restarts and end equal to a full rebuild."""

import datetime as dt
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketframe.plans import bars
from marketframe.sources.tables import LandedTables
from marketframe.sources.versions import DatasetVersions
from marketframe.streaming.ingest import ingest_stream
from marketframe.streaming.merge import apply_deliveries, quarantined
from marketframe.streaming.store import BarStore, state_key
from tests.conftest import data_root

SOURCE = "sf0.001"


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _same_rows(a, b) -> bool:
    """Equal rows, in whatever order of columns, repeats counted."""
    a = a.select(*b.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _landed_in_parts(parts: int) -> tuple[str, list[str]]:
    """Copy raw_bars into ``parts`` files by fetched_at (a made-up landing layout)."""
    src = os.path.join(data_root(), SOURCE)
    table = pq.read_table(os.path.join(src, "raw_bars.parquet"))
    table = table.sort_by("fetched_at")
    out = tempfile.mkdtemp(prefix="mf-landed-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), f)
        files.append(f)
    return out, files


def test_stream_restart_and_late_rows(spark):
    reference = bars.ingest_bars(spark, os.path.join(data_root(), SOURCE))
    instruments = LandedTables(spark, os.path.join(data_root(), SOURCE)).instruments()
    folder, files = _landed_in_parts(6)
    staged = tempfile.mkdtemp(prefix="mf-stream-")
    landing = os.path.join(staged, "raw_bars")
    os.makedirs(landing)
    order = [0, 1, 4, 2, 5, 3]  # later deliveries land before earlier ones
    state = tempfile.mkdtemp(prefix="mf-state-")
    store = BarStore(spark, os.path.join(state, "store"))
    from marketframe import schemas

    def run():
        stream = spark.readStream.schema(schemas.RAW_BARS).option("maxFilesPerTrigger", 1).parquet(landing)
        ingest_stream(stream, instruments, store, os.path.join(state, "checkpoint"))

    for step, i in enumerate(order):
        os.link(files[i], os.path.join(landing, os.path.basename(files[i])))
        if step in (2, 5):
            run()
    assert _same(store.bars(), reference)
    run()
    assert _same(store.bars(), reference)
    assert spark.read.parquet(store.quarantine_path).count() == bars.quarantine_bars(spark, os.path.join(data_root(), SOURCE)).count()


def test_merge_resumes_and_reapplies_nothing(spark):
    data_dir = os.path.join(data_root(), SOURCE)
    t = LandedTables(spark, data_dir)
    raw = t.raw_bars()
    reference = bars.ingest_bars(spark, data_dir)
    root = tempfile.mkdtemp(prefix="mf-merge-")
    store = BarStore(spark, root)
    cut = raw.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    first_half = raw.where(F.unix_micros("fetched_at") <= cut)
    apply_deliveries(first_half, t.instruments(), store, batches=3)
    applied = spark.read.parquet(store.log_path).count()
    assert 0 < applied < raw.select("delivery_id").distinct().count()
    assert _same(apply_deliveries(raw, t.instruments(), store, batches=3), reference)
    logged = spark.read.parquet(store.log_path)
    assert logged.count() == logged.select("delivery_id").distinct().count()
    assert _same_rows(quarantined(store), bars.quarantine_bars(spark, data_dir))
    assert _same(apply_deliveries(raw, t.instruments(), store, batches=3), reference)


def test_versions_read_back_unchanged(spark):
    root = tempfile.mkdtemp(prefix="mf-versions-")
    versions = DatasetVersions(spark, f"ds_{uuid.uuid4().hex[:6]}", root)
    one = spark.range(5).withColumn("v", F.col("id") * 2)
    two = spark.range(7).withColumn("v", F.col("id") * 3)
    assert versions.publish(one, "first") == 1
    assert versions.publish(two, "second") == 2
    assert _same(versions.read(1), one)
    assert _same(versions.read(), two)
    log = versions.versions().orderBy("version").collect()
    assert [r["comment"] for r in log] == ["first", "second"]
    assert versions.unchanged(1) and versions.unchanged(2)
    two.write.mode("overwrite").parquet(versions.path(1))
    assert not versions.unchanged(1)


def test_incremental_scoring_with_late_bars_and_restarts(spark):
    from pyspark.sql import Window

    from marketframe import schemas
    from marketframe.operators.evaluate import linear_prediction
    from marketframe.plans.forecasting import load_linear_model
    from marketframe.streaming.scoring import PredictionSink, sink_events
    from marketframe.streaming.state import scoring_events

    data_dir = os.path.join(data_root(), SOURCE)
    t = LandedTables(spark, data_dir)
    model = load_linear_model(t.model_weights(), "ridge_v1")
    clean = bars.ingest_bars(spark, data_dir)
    w = Window.partitionBy("symbol").orderBy("date")
    prev = clean.select(
        "symbol", "date", F.lag("date").over(w).alias("prev_date"),
        *[F.lag(c).over(w).alias(c) for c in schemas.BAR_VALUE_COLUMNS],
    ).where(F.col("prev_date").isNotNull())
    expected = prev.select("symbol", "date", "prev_date", linear_prediction(model, schemas.BAR_VALUE_COLUMNS).alias("predictions"))

    folder, files = _landed_in_parts(6)
    landing = os.path.join(tempfile.mkdtemp(prefix="mf-score-"), "raw_bars")
    os.makedirs(landing)
    state = tempfile.mkdtemp(prefix="mf-score-state-")
    store = BarStore(spark, os.path.join(state, "store"))
    sink = PredictionSink(store)

    def run():
        stream = spark.readStream.schema(schemas.RAW_BARS).option("maxFilesPerTrigger", 1).parquet(landing)
        q = (
            scoring_events(stream, t.instruments(), model)
            .writeStream.foreachBatch(lambda b, i: sink_events(b, i, store, sink, model))
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    for step, i in enumerate([3, 0, 5, 1, 4, 2]):  # deliveries land out of order
        os.link(files[i], os.path.join(landing, os.path.basename(files[i])))
        if step in (1, 3, 5):
            run()
    got = sink.rows()
    assert spark.read.parquet(sink.late_path).count() > 0
    diff = got.join(expected, ["symbol", "date"], "full_outer").where(
        (got["prev_date"].isNull() != expected["prev_date"].isNull())
        | (got["prev_date"] != expected["prev_date"])
        | (F.abs(got["predictions"] - expected["predictions"]) > 1e-12)
        | (got["predictions"].isNull() != expected["predictions"].isNull())
    )
    assert diff.isEmpty()
    assert got.count() == expected.count()


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("stage", ["quarantine", "upsert", "log"])
def test_merge_stopped_in_its_second_group_ends_like_a_full_rebuild(spark, monkeypatch, tmp_path, stage):
    data_dir = os.path.join(data_root(), SOURCE)
    t = LandedTables(spark, data_dir)
    calls = []

    def stopping(method):
        def call(self, *args):
            calls.append(1)
            if stage == "upsert" and len(calls) == 2:
                raise Stopped
            method(self, *args)
            if len(calls) == 2:
                raise Stopped

        return call

    target = "quarantine" if stage == "quarantine" else "upsert"
    with monkeypatch.context() as patch:
        patch.setattr(BarStore, target, stopping(getattr(BarStore, target)))
        with pytest.raises(Stopped):
            apply_deliveries(t.raw_bars(), t.instruments(), BarStore(spark, str(tmp_path)), batches=3)
    store = BarStore(spark, str(tmp_path))
    assert _same(apply_deliveries(t.raw_bars(), t.instruments(), store, batches=3), bars.ingest_bars(spark, data_dir))
    assert _same_rows(quarantined(store), bars.quarantine_bars(spark, data_dir))


def test_rest_of_a_partly_landed_delivery_is_merged(spark, tmp_path):
    data_dir = os.path.join(data_root(), SOURCE)
    t = LandedTables(spark, data_dir)
    store = BarStore(spark, str(tmp_path))
    apply_deliveries(t.raw_bars().where(F.crc32("symbol") % 2 == 0), t.instruments(), store, batches=2)
    assert _same(apply_deliveries(t.raw_bars(), t.instruments(), store, batches=2), bars.ingest_bars(spark, data_dir))
    assert _same_rows(quarantined(store), bars.quarantine_bars(spark, data_dir))
    store.compact()
    assert _same(store.bars(), bars.ingest_bars(spark, data_dir))
    assert store.delivered().count() == store.bars().count()


def test_first_batches_without_valid_bars_or_scores(spark, tmp_path):
    from marketframe.streaming.scoring import PredictionSink, sink_events
    from marketframe.streaming.state import EVENT_SCHEMA

    day = dt.date(2024, 1, 2)
    bar = ("A", day, "bar", None, None, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, dt.datetime(2024, 1, 3), 1)
    scored = ("A", day + dt.timedelta(days=1), "scored", day, 0.5, *[None] * 9)
    store = BarStore(spark, str(tmp_path))
    sink = PredictionSink(store)
    for number, rows in enumerate([[], [bar], [scored], [scored]]):
        sink_events(spark.createDataFrame(rows, EVENT_SCHEMA), number, store, sink, {"close": 1.0})
        assert store.bars().count() == min(number, 1)
        assert sink.rows().count() == (number > 1)


def test_state_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    key = state_key(spark, "file:///landed/bars")
    monkeypatch.chdir(tmp_path)
    assert state_key(spark, "file:///landed/bars") == key
    assert state_key(spark, "/landed/bars") == state_key(spark, "file:/landed/bars")


def test_small_files_share_a_micro_batch(spark, tmp_path):
    folder, files = _landed_in_parts(4)
    os.rename(folder, tmp_path / "raw_bars.parquet")
    counts = []
    stream = LandedTables(spark, str(tmp_path)).stream("raw_bars")
    query = stream.writeStream.foreachBatch(lambda rows, _: counts.append(rows.count())).option("checkpointLocation", str(tmp_path / "checkpoint"))
    query.trigger(availableNow=True).start().awaitTermination()
    assert counts == [LandedTables(spark, os.path.join(data_root(), SOURCE)).raw_bars().count()]
