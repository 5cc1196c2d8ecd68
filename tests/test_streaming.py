"""Streaming jobs: feed the input in two waves, restart in between, and compare with the batch job.

Each input table is split into several Parquet files in a fresh folder. The first run
sees some files; more files then land and the job is run again on the same output
folder, resuming from its checkpoint. The final table must equal the batch result,
with nothing lost or counted twice.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from kestrel import schemas
from kestrel.plans import matches as match_plans
from kestrel.plans import ratings as rating_plans
from kestrel.plans import reviews as review_plans
from kestrel.streaming import matches as match_stream
from kestrel.streaming import ratings as rating_stream
from kestrel.streaming import reviews as review_stream
from kestrel.streaming import trips as trip_stream
from tests.conftest import as_bag, duck, tables_dir

STATIC = ["movies", "raters"]


def _split(src: str, dst_folder: str, table: str, pieces: int) -> list[str]:
    data = pq.read_table(f"{src}/{table}.parquet")
    os.makedirs(f"{dst_folder}/{table}.parquet", exist_ok=True)
    step = -(-data.num_rows // pieces)
    staged = []
    for i in range(pieces):
        path = f"{dst_folder}/staged-{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        staged.append(path)
    return staged


def _land(staged: list[str], dst_folder: str, table: str) -> None:
    for path in staged:
        shutil.move(path, f"{dst_folder}/{table}.parquet/{os.path.basename(path)}")


def _two_waves(scratch, table, run, name="odd"):
    src = tables_dir(name)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    for t in STATIC:
        shutil.copy(f"{src}/{t}.parquet", f"{feed}/{t}.parquet")
    staged = _split(src, feed, table, 4)
    out = f"{scratch}/out"
    _land(staged[:2], feed, table)
    run(feed, out)
    _land(staged[2:], feed, table)
    return run(feed, out), src


def test_item_stats_stream(spark, scratch):
    got, src = _two_waves(scratch, "ratings", lambda f, o: rating_stream.ratings_stream_item_stats(
        spark, f, out_dir=o, max_files_per_trigger=1))
    assert as_bag(got.collect()) == as_bag(rating_plans.item_rating_stats(spark, src).collect())


def test_incremental_facts_write_each_row_once(spark, scratch):
    got, src = _two_waves(scratch, "ratings", lambda f, o: rating_stream.rating_facts_incremental(
        spark, f, out_dir=o, max_files_per_trigger=1))
    assert as_bag(got.collect()) == as_bag(duck(src).execute(rating_plans.RATING_FACTS_SQL).fetchall())


def test_player_scores_stream(spark, scratch):
    got, src = _two_waves(scratch, "match_stats", lambda f, o: match_stream.match_stream_player_scores(
        spark, f, out_dir=o))
    assert as_bag(got.collect()) == as_bag(match_plans.player_total_score(spark, src).collect())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_player_sessions_stream(spark, scratch, name):
    """Sessions after a restart equal those of the whole log, whatever the order of arrival."""
    got, src = _two_waves(scratch, "match_stats", lambda f, o: match_stream.player_sessions_stream(
        spark, f, out_dir=o, max_files_per_trigger=1), name)
    assert as_bag(got.collect()) == as_bag(duck(src).execute(match_stream.PLAYER_SESSIONS_SQL).fetchall())


def test_late_match_joins_two_sessions(spark, scratch):
    """Rows made up for the test: the last file to arrive closes the break between two sessions."""
    os.makedirs(f"{scratch}/match_stats.parquet")
    fixed = {f.name: 1.0 if f.dataType.typeName() == "double" else 1
             for f in schemas.MATCH_STATS if f.dataType.typeName() != "string"}

    def land(number: int, *times: str) -> None:
        rows = [{**fixed, "match_id": time, "player_name": "ann", "date": f"2025-01-31T{time}:00+0000"} for time in times]
        spark.createDataFrame(rows, schemas.MATCH_STATS).coalesce(1).write.parquet(f"{scratch}/{number}")
        part = next(f for f in os.listdir(f"{scratch}/{number}") if f.endswith(".parquet"))
        shutil.move(f"{scratch}/{number}/{part}", f"{scratch}/match_stats.parquet/{number}.parquet")

    def found() -> list:
        rows = match_stream.player_sessions_stream(spark, scratch, out_dir=f"{scratch}/out").collect()
        return sorted((r.session_start.minute, r.last_match_start.minute, r.matches) for r in rows)

    land(1, "10:00", "10:59", "12:01")
    assert found() == [(0, 59, 2), (1, 1, 1)]
    land(2, "11:30")
    assert found() == [(0, 1, 4)]
    assert not os.path.exists(f"{scratch}/out/checkpoint/state")  # plays are kept once, in their table


def test_trip_dedup_stream(spark, scratch):
    got, src = _two_waves(scratch, "trips", lambda f, o: trip_stream.trips_stream_dedup(spark, f, out_dir=o))
    rows = got.collect()
    assert len(rows) == len({r.ride_id for r in rows})
    assert as_bag(rows) == as_bag(duck(src).execute("SELECT DISTINCT * FROM trips").fetchall())


def test_hourly_station_stream(spark, scratch):
    got, src = _two_waves(scratch, "trips", lambda f, o: trip_stream.trips_stream_station_hourly(
        spark, f, out_dir=o, max_files_per_trigger=2))
    sql = ("SELECT start_station_id, date_trunc('hour', try_strptime(started_at, '%Y-%m-%d %H:%M:%S')) AS h, "
           "count(*) FROM trips WHERE start_station_id IS NOT NULL "
           "AND try_strptime(started_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2")
    assert as_bag(got.collect()) == as_bag(duck(src).execute(sql).fetchall())


def test_review_repair_stream(spark, scratch):
    got, src = _two_waves(scratch, "review_lines", lambda f, o: review_stream.review_stream_repair(
        spark, f, out_dir=o, max_files_per_trigger=1))
    batch = review_plans.repair_records(spark, src, out_dir=f"{scratch}/batch")
    assert as_bag(got.collect()) == as_bag(batch.collect())
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    rejected = spark.read.parquet(f"{scratch}/batch/rejects").collect()
    assert as_bag(quarantine) == as_bag(rejected)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stream_over_a_single_file_table(spark, scratch, folder):
    got = match_stream.match_stream_player_scores(spark, tables_dir(folder), out_dir=f"{scratch}/o")
    assert as_bag(got.collect()) == as_bag(match_plans.player_total_score(spark, tables_dir(folder)).collect())
