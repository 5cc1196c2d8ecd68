"""Rewrites that turn a Python-literal user record line into JSON text.

The raw lines are ``repr`` output: strings in single quotes (double quotes when they
hold an apostrophe) and a bare ``True``/``False`` flag. Three rewrites, applied in
order by :func:`repair_line`, make the line parse as JSON:

1. :func:`normalize_quotes` turns every ``'`` into ``"``;
2. :func:`repair_text_field` turns the ``"`` inside each review text back into ``'``,
   so quotes and apostrophes in the text no longer end the JSON string;
3. :func:`quote_bare_field` wraps the bare flag in quotes.

All of it runs as JVM expressions over the whole line, however long.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _quoted(literal: str) -> str:
    """A Java regex matching ``literal`` exactly."""
    return "\\Q" + literal + "\\E"


def normalize_quotes(col: Column | str) -> Column:
    """Every single quote becomes a double quote."""
    return F.translate(_c(col), "'", '"')


def repair_text_field(col: Column | str, field: str = "review") -> Column:
    """Inside each span from a ``"<field>": "`` marker to the next ``"}``, ``"`` becomes ``'``.

    Spans are found left to right and do not overlap: a marker that falls inside an
    earlier span is part of that span (its quotes are turned too). A marker with no
    ``"}`` anywhere after it leaves the rest of the line unchanged. The field is assumed
    to come last in its object, which is what makes ``"}`` its end.

    The spans are exactly the successive matches of ``marker (.*?) "}``, so the line is
    rebuilt from the text between matches (``split``) and the span contents
    (``regexp_extract_all``), in one linear pass of the regex engine.
    """
    marker = f'"{field}": "'
    close = '"}'
    span = "(?s)" + _quoted(marker) + "(.*?)" + _quoted(close)
    line = _c(col)
    between = F.split(line, span, -1)
    contents = F.regexp_extract_all(line, F.lit(span), 1)
    after = F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0)))
    rebuilt = F.zip_with(contents, after, lambda inner, rest: F.concat(
        F.lit(marker), F.translate(inner, '"', "'"), F.lit(close), rest))
    return F.concat(F.element_at(between, 1), F.array_join(rebuilt, ""))


def quote_bare_field(col: Column | str, field: str = "recommend") -> Column:
    """A bare ``True`` or ``False`` right after ``"<field>": `` is wrapped in double quotes.

    A value already in quotes, and every other character of the line, stay as they are.
    """
    pattern = "(" + re.escape(f'"{field}": ') + ")(True|False)(?![A-Za-z0-9_])"
    return F.regexp_replace(_c(col), pattern, '$1"$2"')


def escape_backslashes(col: Column | str) -> Column:
    """Every backslash is doubled, so that escapes in the text survive parsing as literal text."""
    return F.replace(_c(col), F.lit("\\"), F.lit("\\\\"))


def repair_line(col: Column | str) -> Column:
    """The three rewrites in order: quotes, review spans, bare flags."""
    return quote_bare_field(repair_text_field(normalize_quotes(col)))
