"""Review records: read Python-literal user lines as typed records, flatten and summarise them.

The raw file holds one user record per line, written as a Python literal. A line is a record
when it is exactly one literal of that form and no review text contains ``"}``. It is read by
one pass of a pattern over the raw line, review by review, so its length doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import repair_line
from kestrel.operators.frames import top_k_per_group

# A Python string literal, and a review and a user record made of them. Possessive
# quantifiers keep the matcher from going back, and from recursing once per review.
# Escapes by number need all their digits.
_ESCAPE = (r"\\(?!x(?![0-9A-Fa-f]{2})|u(?![0-9A-Fa-f]{4})|U(?!00(?:0[0-9A-Fa-f]|10)[0-9A-Fa-f]{4}))[^\x01\x02]")
_TEXT = rf"""(?:'[^'\\\x01\x02]*+(?:{_ESCAPE}[^'\\\x01\x02]*+)*+'|"[^"\\\x01\x02]*+(?:{_ESCAPE}[^"\\\x01\x02]*+)*+")"""
_FLAG = "(?:True|False|'True'|'False')"
_FIELDS = ["funny", "posted", "last_edited", "item_id", "helpful", "recommend", "review"]
_REVIEW = r"\{" + ", ".join(f"'{f}': ({_FLAG if f == 'recommend' else _TEXT})" for f in _FIELDS) + r"\}"
_HEAD = rf"^\{{'user_id': ({_TEXT}), 'user_url': ({_TEXT}), 'reviews': \["
_RECORD = _HEAD + rf"(?:{_REVIEW}(?:, {_REVIEW})*+)?+\]\}}$"


# The marks below stand between reviews and fields. Where a line holds such characters itself, they
# are written as two others until the fields are cut out.
_OWN = {"\x03": "\x03c", "\x01": "\x03a", "\x02": "\x03b"}

# A piece of text without escapes, or one escape.
_PIECE = r"[^\\]++|\\(?:[0-7]{1,3}|x..|u.{4}|U.{8}|(?s:.))"
_LETTERS = {"\\": "\\", "'": "'", '"': '"', "a": "\a", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}


def _hidden(line: Column) -> Column:
    """``line`` without the characters that serve as marks."""
    for own, written in _OWN.items():
        line = F.replace(line, F.lit(own), F.lit(written))
    return line


def _shown(text: Column) -> Column:
    """The text that :func:`_hidden` was given."""
    for own, written in reversed(_OWN.items()):
        text = F.replace(text, F.lit(written), F.lit(own))
    return text


def _character(piece: Column) -> Column:
    """What one escape stands for; an unknown one stands for itself."""
    kind, digits = F.substring(piece, 2, 1), F.substring(piece, F.lit(2), F.length(piece))
    number = F.when(kind.isin("x", "u", "U"), F.substring(piece, F.lit(3), F.length(piece))).when(
        digits.rlike("^[0-7]+$"), F.conv(digits, 8, 16))
    named = F.element_at(F.create_map(*[F.lit(x) for pair in _LETTERS.items() for x in pair]), kind)
    return F.coalesce(F.decode(F.unhex(F.lpad(number, 8, "0")), "UTF-32"), named, piece)


def _decoded(literal: Column) -> Column:
    """The value of a Python string literal: without its quotes and with its escapes resolved."""
    text = F.substring(literal, F.lit(2), F.length(literal) - 2)
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), 0)
    value = F.array_join(F.transform(pieces, lambda p: F.when(p.startswith("\\"), _character(p)).otherwise(p)), "")
    return _shown(F.when(text.contains("\\"), value).otherwise(text))


def _review(marked: Column) -> Column:
    """A review struct from its literals, which a control character separates."""
    values = F.split(marked, "\x01")
    written = values[6]
    text = _shown(F.translate(F.substring(written, F.lit(2), F.length(written) - 2), '"', "'"))
    return F.struct(*[_decoded(values[i]).alias(f) for i, f in enumerate(_FIELDS[:5])],
                    F.translate(values[5], "'", "").alias("recommend"), text.alias("review"))


def repaired_text_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, text)``: every raw line after the three rewrites; blank lines stay blank."""
    return lines.select("line_no", repair_line("value").alias("text"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """``(line_no, value, r, ok)``: every line with its record and whether it is one.

    One replacement marks the ends of all reviews and of their fields in the raw line.
    """
    groups = "\x01".join(f"${i + 1}" for i in range(len(_FIELDS)))
    marked = lines.select("line_no", "value", _hidden(F.col("value")).alias("_line")).select(
        "line_no", "value", "_line", F.coalesce(F.col("_line").rlike(_RECORD), F.lit(False)).alias("_form"),
        F.regexp_replace("_line", _REVIEW, f"\x02{groups}\x02").alias("_marked"))
    # Reviews stand at the odd places between marks; the text between them is punctuation.
    reviews = F.transform(F.filter(F.split("_marked", "\x02"), lambda _, i: i % 2 == 1), _review)
    cut_text = F.exists(F.filter(F.split("_marked", "\x02"), lambda _, i: i % 2 == 1),
                        lambda r: F.split(r, "\x01")[6].substr(F.lit(2), F.length(F.split(r, "\x01")[6]) - 2).contains('"}'))
    ok = F.col("_form") & ~cut_text
    record = F.struct(_decoded(F.regexp_extract("_line", _HEAD, 1)).alias("user_id"),
                      _decoded(F.regexp_extract("_line", _HEAD, 2)).alias("user_url"), reviews.alias("reviews"))
    return marked.select("line_no", "value", F.when(ok, record).alias("r"), ok.alias("ok"))


def repair_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ``(line_no, value)`` lines into ``(records, rejects)``.

    ``records`` is ``(line_no, user_id, user_url, reviews)`` with ``reviews`` an array of
    ``(funny, posted, last_edited, item_id, helpful, recommend, review)`` structs:
    ``recommend`` is ``'True'`` or ``'False'``, and ``review`` is the text as written
    between its quotes, escapes kept, with ``"`` turned into ``'``. ``rejects`` keeps
    ``(line_no, value)`` of every other line, so records plus rejects are the input.
    """
    return split_parsed(parse_lines(lines))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` from the output of :func:`parse_lines`.

    Each side is generated from a zero- or one-element array rather than filtered, so the
    optimizer has no predicate to push below the parse (which would parse twice).
    """
    records = parsed.select("line_no", F.explode(F.when(F.col("ok"), F.array("r"))).alias("rec")).select(
        "line_no", F.col("rec.user_id").alias("user_id"), F.col("rec.user_url").alias("user_url"),
        F.col("rec.reviews").alias("reviews"))
    rejects = parsed.select("line_no", F.explode(F.when(~F.col("ok"), F.array("value"))).alias("value"))
    return records, rejects


def review_rows(records: DataFrame) -> DataFrame:
    """One row per review: ``(line_no, position, user_id, item_id, recommend, posted, helpful,
    funny, last_edited, review)`` with ``position`` 1 for a line's first review and
    ``recommend`` a boolean."""
    exploded = records.select("line_no", "user_id", F.posexplode("reviews").alias("pos", "rv"))
    return exploded.select(
        "line_no", (F.col("pos") + 1).cast("int").alias("position"), "user_id",
        F.col("rv.item_id").alias("item_id"), (F.col("rv.recommend") == "True").alias("recommend"),
        F.col("rv.posted").alias("posted"), F.col("rv.helpful").alias("helpful"),
        F.col("rv.funny").alias("funny"), F.col("rv.last_edited").alias("last_edited"),
        F.col("rv.review").alias("review"))


def review_item_stats(rows: DataFrame) -> DataFrame:
    """``(item_id, reviews, recommended, recommend_rate)`` per reviewed game."""
    stats = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("recommend"), 1)).alias("recommended"))
    return stats.withColumn("recommend_rate", F.col("recommended") / F.col("reviews"))


def first_line(lines: DataFrame) -> DataFrame:
    """The line with the least ``line_no``, unchanged: a peek at the file's form before a full run."""
    return lines.orderBy("line_no").limit(1)


def records_as_csv_rows(records: DataFrame) -> DataFrame:
    """``(user_id, user_url, reviews)`` with the reviews as one JSON text cell.

    JSON keys follow the struct's field order (funny, posted, last_edited, item_id,
    helpful, recommend, review), all with string values.
    """
    return records.select("user_id", "user_url", F.to_json("reviews").alias("reviews"))


def review_text_stats(rows: DataFrame) -> DataFrame:
    """``(item_id, reviews, avg_chars, max_chars, avg_words)`` of the review texts per game.

    Lengths count characters of the repaired text; words are maximal runs of characters
    other than space, tab, line feed, vertical tab, form feed and carriage return (an
    empty review has none).
    """
    chars = F.length("review")
    words = F.size(F.filter(F.split(F.col("review"), "\\s+"), lambda w: w != ""))
    return rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(chars).alias("avg_chars"),
        F.max(chars).alias("max_chars"), F.avg(words).alias("avg_words"))


_VOTES = r"^(\d{1,3}(?:,\d{3})*|\d+) of (\d{1,3}(?:,\d{3})*|\d+) people \([^()]*%\) found this review helpful$"


def most_helpful_reviews(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, line_no, position, user_id, helpful_votes, total_votes, recommend, review)``.

    The ``k`` reviews of every game that most readers found helpful; ties go to fewer votes in all, then
    to the earlier line and place in it. Lines with the same text count as the first of them.
    Reviews without votes, or that nobody found helpful, are left out.
    """
    records, _ = repair_records(lines)
    votes = [F.regexp_replace(F.regexp_extract("helpful", _VOTES, i), ",", "").try_cast("long") for i in (1, 2)]
    voted = (review_rows(records).withColumns({"helpful_votes": votes[0], "total_votes": votes[1]})
             .filter(F.col("helpful_votes") > 0))
    first = lines.groupBy(F.sha2(F.col("value").cast("binary"), 256).alias("text")).agg(F.min("line_no").alias("line_no"))
    order = [F.col("helpful_votes").desc(), F.col("total_votes").asc(), F.col("line_no").asc(), F.col("position").asc()]
    best = top_k_per_group(voted.join(first, "line_no", "left_semi"), ["item_id"], order, k)
    return best.select("item_id", "rank", "line_no", "position", "user_id", "helpful_votes", "total_votes", "recommend", "review")
