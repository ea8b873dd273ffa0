"""Check that streaming results match batch regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.feeds import CLICKSTREAM, ENTITY_KEY, FEEDS, LOANS
from loanloom.plans.bronze import ingest_feed
from loanloom.plans.layers import StoredLayers, open_layers
from loanloom.quality.deliveries import feed_keys
from loanloom.sources.inputs import Deliveries
from loanloom.streaming import features, ingest, monitors
from loanloom.streaming.runner import DeliveryStreams, await_queries
from tests.support import ARROW_TYPES, assert_same_rows, deliver, month


@pytest.fixture
def replay(spark, tmp_path, delivered_rows, mart):
    """Return a function that writes all rows in random order to three files per input and runs a stream twice.

    The first run processes two micro-batches. The second batch's commit file is then deleted to simulate a crash
    just before the commit, so the next run replays that batch before processing the last one.
    """

    def run(start_queries) -> None:
        input_dir = tmp_path / "inbox"
        streams = DeliveryStreams(spark, str(tmp_path / "inbox"), files_per_batch=1)
        shuffled = {
            name: random.Random(5).sample(rows, len(rows))
            for name, rows in delivered_rows.items()
        }
        batches = [
            {name: rows[i::3] for name, rows in shuffled.items()} for i in range(3)
        ]

        deliver(input_dir, "first", **batches[0])
        deliver(input_dir, "second", **batches[1])
        await_queries(start_queries(streams, mart))
        last_commits = [
            path
            for path in Path(mart.root).glob("progress/streams/*/commits/*")
            if "1" in path.name
        ]
        assert last_commits
        for path in last_commits:
            path.unlink()

        deliver(input_dir, "third", **batches[2])
        await_queries(start_queries(streams, mart))

    return run


def test_bronze_ingest(replay, mart, built, delivered_rows):
    replay(ingest.start_bronze_ingest)
    for feed in FEEDS:
        assert_same_rows(
            StoredLayers(mart).bronze(feed), StoredLayers(built).bronze(feed)
        )
    row_counts_df = (
        ingest.count_ingest_outcomes(mart).groupBy("table_name").sum("row_count")
    )
    assert_same_rows(
        row_counts_df,
        [(feed.bronze_table, len(delivered_rows[feed.source_table])) for feed in FEEDS],
    )


def test_silver_loans(replay, mart, built):
    replay(ingest.start_silver_loans)
    assert_same_rows(
        StoredLayers(mart).silver(LOANS), StoredLayers(built).silver(LOANS)
    )


def test_silver_clickstream(replay, mart, built):
    replay(features.start_silver_features)
    assert_same_rows(
        StoredLayers(mart).silver(CLICKSTREAM), StoredLayers(built).silver(CLICKSTREAM)
    )


def test_feature_store(replay, mart, built):
    replay(features.start_feature_store)
    assert StoredLayers(mart).gold().dtypes == StoredLayers(built).gold().dtypes
    assert_same_rows(StoredLayers(mart).gold(), StoredLayers(built).gold())


def test_feed_health(spark, replay, mart, delivered):
    replay(monitors.start_feed_health)
    assert_same_rows(
        monitors.read_feed_health(mart),
        monitors.compute_daily_health(feed_keys(Deliveries(spark, delivered))),
    )


def test_arrears_watchlist(replay, mart, built):
    replay(monitors.start_arrears_watchlist)
    watchlist_df = monitors.read_watchlist(mart)
    assert_same_rows(
        watchlist_df, monitors.find_delinquent_loans(StoredLayers(built).silver(LOANS))
    )
    assert_same_rows(
        watchlist_df.filter("loan_id = 'story'"),
        [("story", month(1), month(12), 6, 153, month(12), True)],
    )


def test_watchlist_uses_rocksdb_state_store_and_preserves_session_conf(
    spark, delivered, mart
):
    conf_before = spark.conf.getAll
    (query,) = monitors.start_arrears_watchlist(DeliveryStreams(spark, delivered), mart)
    await_queries([query])
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == conf_before


def test_features_are_joined_to_late_arriving_label(spark, tmp_path, mart):
    def process_delivery(part: str, **tables) -> list:
        input_dir = deliver(tmp_path / "inbox", part, **tables)
        await_queries(
            features.start_feature_store(DeliveryStreams(spark, input_dir), mart)
        )
        return StoredLayers(mart).gold().select(*ENTITY_KEY, "label", "age").collect()

    assert (
        process_delivery(
            "early",
            feature_attributes=[
                {"customer_id": "a_", "snapshot_date": "1/1/2023", "age": "30"}
            ],
        )
        == []
    )
    label = {"customer_id": "a", "snapshot_date": month(1), "label": 1}
    assert process_delivery("late", label_store=[label]) == [("a", month(1), 1, 30.0)]


def test_gold_matches_batch_with_undeclared_measure_column(spark, tmp_path, mart):
    input_dir = deliver(
        tmp_path / "inbox",
        label_store=[{"customer_id": "a", "snapshot_date": month(1), "label": 1}],
    )
    measures = {
        name: pa.array([1]).cast(ARROW_TYPES[dtype])
        for name, dtype in CLICKSTREAM.columns.items()
    }
    keys = {
        "customerid": ["a"],
        "snapshot_date": ["2023-01-01"],
        "received_at": [datetime(2023, 1, 2)],
    }
    pq.write_table(
        pa.table(measures | keys | {"fe_21": ["5_"]}),
        f"{input_dir}/feature_clickstream.parquet/all.parquet",
    )

    await_queries(features.start_feature_store(DeliveryStreams(spark, input_dir), mart))
    assert StoredLayers(mart).gold().first().click_sum == 25
    assert_same_rows(StoredLayers(mart).gold(), open_layers(spark, input_dir).gold())


def test_batch_jobs_and_append_streams_cannot_write_to_same_table(
    spark, delivered, mart
):
    batch_source = Deliveries(spark, delivered)
    streams = DeliveryStreams(spark, delivered)
    await_queries(ingest.start_bronze_ingest(streams, mart, [month(1)], [LOANS]))
    with pytest.raises(ValueError, match="belongs to a stream"):
        ingest_feed(batch_source, LOANS, mart, [month(1)])

    ingest_feed(batch_source, CLICKSTREAM, mart, [month(1)])
    with pytest.raises(ValueError, match="written in batch"):
        ingest.start_bronze_ingest(streams, mart, [month(1)])
    assert not spark.streams.active
