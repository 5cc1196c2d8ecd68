"""Multi-valued genre fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tags(col: Column | str, sep: str = "|") -> Column:
    """Split a separated tag field into an array, at every separator and in order.

    The separator is taken literally (a bare ``|`` would be a regex alternation and split
    between every character). Nothing is trimmed, lower-cased or de-duplicated, and empty
    pieces are kept, so ``'Drama|Drama'`` gives two elements.
    """
    return F.split(col, "\\Q" + sep + "\\E", -1)
