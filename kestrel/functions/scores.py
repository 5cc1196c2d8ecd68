"""Scores: the smoothed item rating and the composite match score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bayesian_average(n: Column | str, mean: Column | str, prior: float = 3.0, weight: int = 10) -> Column:
    """``(n · mean + weight · prior) / (n + weight)``: the mean pulled towards ``prior``.

    An item with few ratings stays near the prior; one with many keeps its own mean.
    """
    return (_c(n) * _c(mean) + F.lit(weight * prior)) / (_c(n) + F.lit(weight))


def placement_points(rank: Column | str) -> Column:
    """``1000 - 10 · (rank - 1)``; not clamped, so rank 102 gives -10."""
    return F.lit(1000) - F.lit(10) * (_c(rank).cast("long") - 1)


def match_score(rank: Column | str, assists: Column | str, kills: Column | str, damage: Column | str,
                assist_points: int = 50, kill_points: int = 100) -> Column:
    """Composite score of one player in one match, as a long; NULL if any input is NULL."""
    return (placement_points(rank)
            + F.lit(assist_points) * _c(assists).cast("long")
            + F.lit(kill_points) * _c(kills).cast("long")
            + _c(damage).cast("long"))
