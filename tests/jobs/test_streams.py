"""Streaming jobs must produce the same result after a restart and when a micro-batch is replayed."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candlemill.streaming import averages, bars, live, signals
from candlemill.streaming.feeds import Feed, replay_as_feed
from candlemill.streaming.tables import compact_tables
from tests.expected.catalogue import check_query_result
from tests.frames import assert_same_rows, collect_to_pandas, rows_of
from tests.jobs.outputs import document, latest_run
from tests.shuffles import recorded_shuffles, find_shuffles

JOBS = {
    "stream_bars_upsert": (bars.upsert_bars, "bars"),
    "stream_late_bar_audit": (bars.audit_late_bars, "bars"),
    "stream_hourly_bars": (bars.hourly_bars, "bars"),
    "stream_sliding_volume": (bars.sliding_volume, "bars"),
    "stream_ema_state": (averages.running_averages, "bars"),
    "stream_signal_cooldown": (signals.cool_down, "signals"),
}


def split_by_arrival(path):
    table = pq.read_table(path)
    in_arrival_order = table.sort_by(table.column_names[0])
    return (
        in_arrival_order[: 4 * len(table) // 5],
        in_arrival_order[4 * len(table) // 5 :],
    )


def write_feed_file(feed_dir: Path, file_index: int, table) -> Feed:
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(table, feed_dir / f"{file_index}.parquet")
    os.utime(feed_dir / f"{file_index}.parquet", (file_index, file_index))
    return Feed(str(feed_dir))


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_uncommitted_batch_without_loss_or_duplicates(
    spark, sample, sample_tables, tmp_path, out, name
):
    job, table_name = JOBS[name]
    early, late = split_by_arrival(sample.path(table_name))
    job(spark, write_feed_file(tmp_path / "landed", 1, early), out)
    # Deleting the commit log entry makes Spark replay the first micro-batch.
    for commit_file in Path(out, "checkpoint/commits").iterdir():
        commit_file.unlink()
    check_query_result(
        name,
        collect_to_pandas(
            job(spark, write_feed_file(tmp_path / "landed", 2, late), out)
        ),
        sample_tables,
    )


def test_upsert_is_independent_of_arrival_order(
    spark, sample, sample_tables, tmp_path, out
):
    early, late = split_by_arrival(sample.path("bars"))
    write_feed_file(tmp_path / "landed", 1, late)
    write_feed_file(tmp_path / "landed", 2, late[:0])
    upserted_df = bars.upsert_bars(
        spark, write_feed_file(tmp_path / "landed", 3, early), out
    )
    check_query_result(
        "stream_bars_upsert", collect_to_pandas(upserted_df), sample_tables
    )


@pytest.mark.parametrize(
    "job", [bars.upsert_bars, bars.hourly_bars, bars.sliding_volume]
)
def test_small_batch_writes_incrementally_and_compaction_preserves_rows(
    spark, sample, tmp_path, out, job
):
    early, late = split_by_arrival(sample.path("bars"))
    write_feed_file(tmp_path / "landed", 1, early)
    feed = write_feed_file(
        tmp_path / "landed", 2, pa.concat_tables([early[:10], late[:10]])
    )
    before_compaction = collect_to_pandas(job(spark, feed, out))
    n_written = sum(
        pq.read_metadata(file).num_rows
        for file in latest_run(f"{out}/tables").rglob("*.parquet")
    )
    assert len(early) > 15_000 and 0 < n_written <= 100

    compact_tables(spark, out)
    partitions = [
        dirs
        for table in document(f"{out}/tables")["tables"].values()
        for dirs in table.values()
    ]
    assert {len(dirs) for dirs in partitions} == {1}
    assert_same_rows(collect_to_pandas(job(spark, feed, out)), before_compaction)


def test_final_bars_deduplicates_and_drops_late_records(spark, tmp_path, out, caplog):
    def make_bars(*minutes):
        times = pa.array(
            pd.Timestamp("2024-01-01") + pd.to_timedelta(minutes, "min"),
            pa.timestamp("us", "UTC"),
        )
        prices = dict.fromkeys(
            ("open", "high", "low", "close"), pa.array(minutes, pa.float32())
        )
        return pa.table(
            {
                "symbol": ["A"] * len(minutes),
                "ts": times,
                **prices,
                "volume": [1.0] * len(minutes),
            }
        )

    for file_index, minutes in enumerate(
        [(5, 10, 10, 65), (0, 10, 100), (105,), (15, 160)], start=1
    ):
        feed = write_feed_file(tmp_path / "landed", file_index, make_bars(*minutes))
    hourly_df = live.final_bars(spark, feed, out)
    assert rows_of(hourly_df, "hour(ts)", "open", "close", "volume") == [
        (0, 0, 10, 3),
        (1, 65, 105, 3),
    ]
    assert "1 deliveries" in caplog.text
    assert [
        json.loads(path.read_text())["n_late"]
        for path in Path(out, "late").glob("*.json")
    ] == [1]


def test_replay_emits_unsorted_table_in_order_without_shuffle(spark, tmp_path, out):
    # The first partitions hold ids from every batch and the last only high ids, so file counts differ between batches.
    source_df = (
        spark.range(0, 900, 1, 3)
        .selectExpr("id * 7 % 900 AS id")
        .union(spark.range(900, 1000, 1, 2))
    )
    with recorded_shuffles(spark) as shuffles:
        feed = replay_as_feed(source_df, "id", str(tmp_path / "landed"))
    batches = []
    feed.run(
        feed.read(spark, "id long").writeStream.foreachBatch(
            lambda df, _: batches.append(rows_of(df))
        ),
        out,
    )
    assert not shuffles and len(batches) == 3 and min(map(len, batches)) > 250
    assert [row for batch in batches for row in batch] == [
        (row_id,) for row_id in range(1000)
    ]


def test_high_watermarks_shuffle_input_once_and_propagate_across_blocks(cut_finely):
    session = cut_finely(10)
    columns = (
        "id AS bar_id",
        "nullif(string(id % 3), '2') AS symbol",
        "timestamp(id + hash(id) % 9) AS ts",
    )
    batch_df = session.range(500).selectExpr(*columns, "1F AS close")
    result_df = bars.with_high_watermarks(
        batch_df, session.sql("SELECT '0' AS symbol, timestamp(200) AS ts")
    )
    assert len(find_shuffles(result_df, "close")) == 1

    watermarks = {"0": 200}
    for _, symbol, ts, watermark, is_new in rows_of(
        result_df, "bar_id", "symbol", "bigint(ts)", "bigint(mark)", "is_new"
    ):
        assert (watermark, is_new) == (
            watermarks.get(symbol),
            symbol not in watermarks or ts > watermarks[symbol],
        )
        watermarks[symbol] = max(ts, watermarks.get(symbol, ts))
    assert result_df.count() == 500


def test_upsert_shuffles_batch_once_and_reads_back_without_shuffle(
    spark, sample, tmp_path, out
):
    with recorded_shuffles(spark) as shuffles:
        upserted_df = bars.upsert_bars(
            spark,
            write_feed_file(tmp_path / "landed", 1, pq.read_table(sample.path("bars"))),
            out,
        )
    assert len(shuffles) == 1 and not find_shuffles(upserted_df)
    assert (
        upserted_df.count() == sample.lake().select("symbol", "ts").distinct().count()
    )


def test_hourly_bars_shuffles_once_to_store_and_once_to_aggregate(
    cut_finely, sample, tmp_path, out
):
    session = cut_finely(1000)
    with recorded_shuffles(session, ":float") as shuffles:
        bars.hourly_bars(
            session,
            write_feed_file(tmp_path / "landed", 1, pq.read_table(sample.path("bars"))),
            out,
        )
    assert len(shuffles) == 2


def test_running_averages_shuffles_input_once_and_writes_without_repartitioning(
    cut_finely, sample, tmp_path, out
):
    session = cut_finely(1000)
    with recorded_shuffles(session) as shuffles:
        averages.running_averages(
            session,
            write_feed_file(tmp_path / "landed", 1, pq.read_table(sample.path("bars"))),
            out,
        )
    assert sum("bar_id" in schema for schema in shuffles) == 1
    assert not any("atr:double,part" in schema for schema in shuffles)
