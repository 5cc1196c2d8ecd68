"""Declared schemas of the input tables and of the repaired review records.

Inputs are always read with these schemas, never inferred: inference costs an extra
pass over each file and can change a type (a zip code losing its leading zero).
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

# The trip log as its CSV carries it: times are text, coordinates are numbers.
TRIPS = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("ended_at", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
])

MATCH_STATS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("game_size", T.IntegerType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("match_mode", T.StringType()),
    T.StructField("party_size", T.IntegerType()),
    T.StructField("player_assists", T.IntegerType()),
    T.StructField("player_dbno", T.IntegerType()),
    T.StructField("player_dist_ride", T.DoubleType()),
    T.StructField("player_dist_walk", T.DoubleType()),
    T.StructField("player_dmg", T.IntegerType()),
    T.StructField("player_kills", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("player_survive_time", T.DoubleType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("team_placement", T.IntegerType()),
])

REVIEW_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

PLACES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("population", T.LongType()),
])

LINKS = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("cost", T.IntegerType()),
])

# One review inside a user record; ``review`` is always the last field.
REVIEW = T.StructType([
    T.StructField("funny", T.StringType()),
    T.StructField("posted", T.StringType()),
    T.StructField("last_edited", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("recommend", T.StringType()),
    T.StructField("review", T.StringType()),
])

USER_RECORD = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW)),
])

TABLES = {
    "movies": MOVIES,
    "raters": RATERS,
    "ratings": RATINGS,
    "trips": TRIPS,
    "match_stats": MATCH_STATS,
    "review_lines": REVIEW_LINES,
    "places": PLACES,
    "links": LINKS,
}
