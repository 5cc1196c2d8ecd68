"""Raw file formats: read with declared schemas, write, and read back.

All file contents here are made up for the test.
"""

from __future__ import annotations

import os

from kestrel import schemas
from kestrel.operators import ratings as R
from kestrel.sources import files


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_header_csv_is_all_text_with_empty_as_null(spark, scratch):
    path = _write(f"{scratch}/m.csv", "player_name,player_kills,player_dist_walk\nann,2,0.5\n,3,0\n")
    df = files.scan_csv_header(spark, path)
    assert dict(df.dtypes) == {"player_name": "string", "player_kills": "string", "player_dist_walk": "string"}
    assert [tuple(r) for r in df.collect()] == [("ann", "2", "0.5"), (None, "3", "0")]


def test_movie_files_with_double_colon_latin1_and_leading_quote(spark, scratch):
    _write(f"{scratch}/ml/movies.dat", '1::"Quoted" Start (1990)::Comedy|Drama\n2::Café (1991)::War\n',
           encoding="latin-1")
    _write(f"{scratch}/ml/users.dat", "1::F::25::3::01234\n2::M::18::0::98765-4321\n", encoding="latin-1")
    _write(f"{scratch}/ml/ratings.dat", "1::1::5::978300760\n2::2::3::978302109\n9::1::1::978301968\n",
           encoding="latin-1")
    t = files.scan_movie_files(spark, f"{scratch}/ml")
    movies = {r.item_id: r.title for r in t["movies"].collect()}
    assert movies == {1: '"Quoted" Start (1990)', 2: "Café (1991)"}
    assert [r.zip_code for r in t["raters"].orderBy("user_id").collect()] == ["01234", "98765-4321"]
    facts = R.rating_facts(R.RatingTables(t["movies"], t["raters"], t["ratings"]))
    assert facts.count() == 2
    assert facts.filter("item_id = 1").first().tags == ["Comedy", "Drama"]


def test_text_lines_numbered_in_order(spark, scratch):
    body = "".join(f"line {i}\n" for i in range(1, 2001))
    df = files.scan_text_lines(spark, _write(f"{scratch}/t.txt", body))
    rows = df.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 2001))
    assert all(r.value == f"line {r.line_no}" for r in rows)
    assert [tuple(r) for r in files.scan_text_lines(spark, f"{scratch}/t.txt", limit=1).collect()] == [(1, "line 1")]


def test_json_lines_keep_bad_lines(spark, scratch):
    good = '{"user_id": "u", "user_url": "x", "reviews": [{"funny": "", "posted": "p", "last_edited": "", ' \
           '"item_id": "1", "helpful": "h", "recommend": "True", "review": "ok"}]}'
    df = files.scan_json_lines(spark, _write(f"{scratch}/j.json", good + "\n{broken\n"))
    rows = df.collect()
    assert rows[0].user_id == "u" and rows[0].reviews[0].review == "ok" and rows[0]._corrupt is None
    assert rows[1]._corrupt == "{broken"


def test_graph_tables(spark, scratch):
    nodes = _write(f"{scratch}/n.csv", 'id,latitude,longitude,population\n"A",1.5,2.5,10\n"B",,,\n')
    edges = _write(f"{scratch}/e.csv", 'src,dst,relationship,cost\n"A","B","EROAD",3\n"B","Z","RAIL",\n')
    n, e = files.scan_graph_tables(spark, nodes, edges)
    assert [tuple(r) for r in n.collect()] == [("A", 1.5, 2.5, 10), ("B", None, None, None)]
    assert [tuple(r) for r in e.collect()] == [("A", "B", "EROAD", 3), ("B", "Z", "RAIL", None)]


def test_csv_sink_round_trip_keeps_quotes_and_spaces(spark, scratch):
    rows = [("a", ' lead and trail ', 'has "quotes", commas'), ("b", "", "line")]
    df = spark.createDataFrame(rows, "user_id string, user_url string, reviews string")
    files.sink_csv(df, f"{scratch}/out")
    back = files.read_csv_with_header(spark, f"{scratch}/out", "user_id string, user_url string, reviews string")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_text_sink(spark, scratch):
    df = spark.createDataFrame([(1, "x y"), (2, "")], schemas.REVIEW_LINES)
    files.sink_text_lines(df.orderBy("line_no"), "value", f"{scratch}/txt")
    back = spark.read.text(f"{scratch}/txt").collect()
    assert sorted(r.value for r in back) == ["", "x y"]


def test_raw_files_feed_the_same_operators(spark, scratch):
    from kestrel.operators import matches as M
    from kestrel.operators import reviews as V
    from kestrel.operators import trips as T
    from kestrel.plans import matches as match_plans
    from kestrel.plans import ratings as rating_plans
    from kestrel.plans import reviews as review_plans
    from kestrel.plans import trips as trip_plans

    _write(f"{scratch}/ml/movies.dat", "1::A (2000)::Comedy\n2::B (2001)::Drama|Comedy\n", encoding="latin-1")
    _write(f"{scratch}/ml/users.dat", "1::F::25::3::01234\n", encoding="latin-1")
    _write(f"{scratch}/ml/ratings.dat", "1::1::4::978300760\n1::2::2::978300761\n", encoding="latin-1")
    top = R.top_items(rating_plans.load_raw(spark, f"{scratch}/ml")).collect()
    assert [r.item_id for r in top] == [1, 2]

    trips_csv = _write(f"{scratch}/trips.csv",
                       "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
                       "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n"
                       "r1,classic_bike,2024-06-01 10:00:00,2024-06-01 10:05:00,One,S1,Two,S2,0,0,0,1,member\n")
    edges = T.trip_edges(trip_plans.load_csv(spark, trips_csv)).collect()
    assert [(e.src, e.dst) for e in edges] == [("S1", "S2")]

    match_csv = _write(f"{scratch}/m.csv", "player_name,player_kills,player_assists,player_dmg,team_placement,"
                                           "player_dist_walk\nann,2,1,150,1,10.5\nann,x,0,90,11,0\n")
    totals = M.player_total_score(match_plans.load_csv(spark, match_csv)).collect()
    assert [(r.player_name, r.total_score, r.games) for r in totals] == [("ann", 1400, 2)]

    text = _write(f"{scratch}/reviews.txt", "{'user_id': 'u', 'user_url': 'x', 'reviews': []}\n\n")
    records, rejects = V.repair_records(review_plans.load_text(spark, text))
    assert [r.line_no for r in records.collect()] == [1] and [r.line_no for r in rejects.collect()] == [2]
