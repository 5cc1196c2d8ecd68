"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from kestrel.functions.geo import EARTH_RADIUS_KM, haversine_km
from kestrel.functions.scores import bayesian_average, match_score, placement_points
from kestrel.functions.tags import split_tags
from kestrel.functions.text import (
    escape_backslashes,
    normalize_quotes,
    quote_bare_field,
    repair_line,
    repair_text_field,
)
from kestrel.functions.times import (
    epoch_seconds_to_timestamp,
    instant_millis,
    millis_to_ntz,
    parse_bound,
    to_epoch_millis,
    trip_duration_ms,
    wall_clock_millis,
    wall_clock_ntz,
)

__all__ = [
    "EARTH_RADIUS_KM", "haversine_km", "bayesian_average", "match_score", "placement_points",
    "split_tags", "escape_backslashes", "normalize_quotes", "quote_bare_field",
    "repair_line", "repair_text_field", "epoch_seconds_to_timestamp", "instant_millis",
    "millis_to_ntz", "parse_bound", "to_epoch_millis", "trip_duration_ms", "wall_clock_millis", "wall_clock_ntz",
]
