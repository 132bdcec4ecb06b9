"""Landed CSV feeds: header removal, positional field split, validation and
typed parsing of the click and booking layouts.

A landed table has one row per text line: ``file_name`` (``feed/part.csv``),
``line_no`` (1-based within the file) and ``line``. Files are comma separated
with no quoting; ``?`` marks a missing number. Parsing is done with built-in
column expressions only (split, positional ``get``, regex match, ``try_cast``)
so it runs inside generated code on every executor, with no Python workers
and no shuffle of the lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.functions.columns import decimal_value, is_binary_label, marker_value
from clickcast.session import written


@dataclass(frozen=True)
class Layout:
    """A positional CSV layout. ``skip`` leading id/text fields are never
    parsed; ``label_field`` and ``features`` are 1-based field numbers."""

    name: str
    columns: tuple[str, ...]
    skip: int
    label_field: int

    @property
    def width(self) -> int:
        return len(self.columns)

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def feature_fields(self) -> list[int]:
        return list(range(self.skip + 1, self.label_field))

    @property
    def feature_names(self) -> list[str]:
        return [self.columns[i - 1] for i in self.feature_fields]

    @property
    def label_name(self) -> str:
        return self.columns[self.label_field - 1]


# Column names of the two export layouts, in file order.
CLICK = Layout(
    name="click",
    columns=(
        "srch_id", "date_time", "site_id", "srch_destination_id", "prop_id",
        "position", "price_usd", "prop_starrating", "prop_review_score",
        "promotion_flag", "prop_location_score2", "orig_destination_distance",
        "srch_length_of_stay", "srch_booking_window", "click_bool",
    ),
    skip=5,
    label_field=15,
)
BOOKING = Layout(
    name="booking",
    columns=(
        "srch_id", "date_time", "site_id", "prop_id", "position", "price_usd",
        "prop_starrating", "prop_review_score", "promotion_flag",
        "prop_location_score2", "srch_length_of_stay", "srch_booking_window",
        "srch_adults_count", "srch_room_count", "booking_bool", "click_bool",
    ),
    skip=4,
    label_field=15,
)

# Feed folder -> layout of its files.
FEEDS: dict[str, Layout] = {
    "click_train": CLICK,
    "click_score": CLICK,
    "booking_train": BOOKING,
    "booking_score": BOOKING,
}


def feed_col(file_name: str | Column = "file_name") -> Column:
    """The feed of a file: the folder before the first slash."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def with_feed(lines: DataFrame) -> DataFrame:
    return lines.withColumn("feed", feed_col())


def lines_of_feeds(lines: DataFrame, feeds: list[str]) -> DataFrame:
    """Restrict a landed table to files of the given feeds. The predicate is
    a prefix match on ``file_name`` so it reaches the Parquet scan."""
    cond = reduce(lambda a, b: a | b,
                  [F.col("file_name").startswith(f + "/") for f in feeds])
    return lines.where(cond)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line equal to its own file's line 1, wherever it occurs.

    Header texts are few (one per export layout), so lines that could be a
    header are found by their text first; only those are compared with the
    first line of their own file, and the bulk of the lines stays where it is
    read."""
    first = written(lines.where((F.col("line_no") == 1) & F.col("line").isNotNull()).select("file_name", "line"),
                    "first_lines")
    texts = written(first.select("line").distinct(), "header_texts")
    plain = lines.join(texts, "line", "left_anti").select(*lines.columns)
    like_header = lines.join(texts, "line", "left_semi")
    return plain.unionByName(like_header.join(first, ["file_name", "line"], "left_anti").select(*lines.columns))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (split at every comma, empty fields kept, trailing ones
    too) and ``n_fields``."""
    return (lines.withColumn("fields", F.split(F.col("line"), ",", -1))
            .withColumn("n_fields", F.size("fields")))


def _field(i: int) -> Column:
    """1-based field ``i`` of ``fields``; NULL past the end."""
    return F.get(F.col("fields"), i - 1)


_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def layout_pattern(layout: Layout) -> str:
    """One regular expression for a well-formed line of ``layout``: the
    layout's width, any text in skipped fields, ``?`` or a decimal number in
    feature fields and a decimal number as the label."""
    parts = []
    for i in range(1, layout.width + 1):
        if i in layout.feature_fields:
            parts.append(r"(?:\?|" + _NUMBER + ")")
        elif i == layout.label_field:
            parts.append(_NUMBER)
        else:
            parts.append("[^,]*")
    return "^" + ",".join(parts) + r"\z"


def parse_feed_lines(lines: DataFrame, headers_dropped: bool = False) -> DataFrame:
    """Validate and type every data line of the four feeds.

    Output columns: ``feed, file_name, line_no, line, n_fields, label,
    features, valid, reason``. ``reason`` is NULL for a valid line, otherwise
    the first failed check: ``wrong_width``, ``bad_label`` (field 15 not 0 or
    1 as a number), ``bad_feature`` (a feature neither ``?`` nor a finite
    decimal number). Features keep field order with ``?`` read as 0.0.
    Lines of files outside the four feeds are left out.

    A line is first matched against its layout's single pattern; only lines
    that fail it (or carry an out-of-range value) go through the field by
    field checks that name the reason.
    """
    data = lines if headers_dropped else drop_headers(lines)
    data = split_fields(data.withColumn("feed", feed_col()).where(F.col("feed").isin(list(FEEDS))))
    is_click = F.col("feed").isin([f for f, lay in FEEDS.items() if lay is CLICK])
    width = F.when(is_click, F.lit(CLICK.width)).otherwise(F.lit(BOOKING.width))
    well_formed = F.when(is_click, F.col("line").rlike(layout_pattern(CLICK))).otherwise(
        F.col("line").rlike(layout_pattern(BOOKING)))
    n_values = max(len(CLICK.feature_fields), len(BOOKING.feature_fields))

    def fast_value(k: int) -> Column:
        def at(lay: Layout) -> Column:
            ff = lay.feature_fields
            if k >= len(ff):
                return F.lit(None).cast("double")
            f = _field(ff[k])
            return F.when(f == F.lit("?"), F.lit(0.0)).otherwise(f.try_cast("double"))
        return F.when(is_click, at(CLICK)).otherwise(at(BOOKING)).alias(f"_v{k}")

    typed = data.select(
        "feed", "file_name", "line_no", "line", "fields", "n_fields",
        well_formed.alias("_formed"),
        (F.col("n_fields") == width).alias("_width_ok"),
        _field(CLICK.label_field).try_cast("double").alias("_label"),
        *[fast_value(k) for k in range(n_values)],
    )
    vals = [F.col(f"_v{k}") for k in range(n_values)]
    n_click = len(CLICK.feature_fields)
    inf = F.lit(float("inf"))
    finite_click = reduce(lambda a, b: a & b, [F.abs(v) < inf for v in vals[:n_click]])
    finite_booking = reduce(lambda a, b: a & b, [F.abs(v) < inf for v in vals])
    valid = (F.col("_formed")
             & F.when(is_click, finite_click).otherwise(finite_booking)
             & F.col("_label").isin(0.0, 1.0))
    features = F.when(is_click, F.array(*vals[:n_click])).otherwise(F.array(*vals))

    def slow_value(k: int) -> Column:
        def at(lay: Layout) -> Column:
            ff = lay.feature_fields
            return marker_value(_field(ff[k])) if k < len(ff) else F.lit(0.0)
        return F.when(is_click, at(CLICK)).otherwise(at(BOOKING))

    any_bad = reduce(lambda a, b: a | b, [slow_value(k).isNull() for k in range(n_values)])
    label_ok = is_binary_label(decimal_value(_field(CLICK.label_field)))
    reason = (F.when(F.col("valid"), F.lit(None).cast("string"))
              .when(~F.col("_width_ok"), F.lit("wrong_width"))
              .when(~label_ok, F.lit("bad_label"))
              .when(any_bad, F.lit("bad_feature"))
              .otherwise(F.lit("bad_feature")))
    staged = typed.select(
        "feed", "file_name", "line_no", "line", "fields", "n_fields", "_width_ok",
        F.when(F.col("_width_ok"), F.col("_label")).alias("label"),
        features.alias("features"), valid.alias("valid"))
    return staged.select(
        "feed", "file_name", "line_no", "line", "n_fields", "label", "features", "valid",
        reason.alias("reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed labelled rows."""
    return parsed.where(F.col("valid")).select(
        "feed", "file_name", "line_no", "label", "features")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with the first reason they fail, the text kept unchanged."""
    return parsed.where(~F.col("valid")).select(
        "file_name", "line_no", "reason", "n_fields", "line")


def feed_rows(lines: DataFrame, feeds: list[str]) -> DataFrame:
    """Valid typed rows of the given feeds (the scan is pruned to them)."""
    return valid_rows(parse_feed_lines(lines_of_feeds(lines, feeds)))


def file_line_counts(lines: DataFrame) -> DataFrame:
    """Per landed file: all lines, header lines, valid and bad data lines."""
    data = parse_feed_lines(lines)
    data_counts = data.groupBy("file_name").agg(
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"))
    all_counts = (lines.where(feed_col().isin(list(FEEDS)))
                  .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
    return (all_counts.join(data_counts, "file_name", "left")
            .select(feed_col().alias("feed"), "file_name", "lines",
                    (F.col("lines") - F.coalesce("valid_lines", F.lit(0))
                     - F.coalesce("bad_lines", F.lit(0))).alias("header_lines"),
                    F.coalesce("valid_lines", F.lit(0)).cast("long").alias("valid_lines"),
                    F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines")))


class BadLinesError(ValueError):
    """Raised by strict ingest when a feed holds a bad data line."""


def strict_report(lines: DataFrame) -> DataFrame:
    """Per feed: data lines, bad lines, whether it passes, and the first bad
    line by file name then line number."""
    data = parse_feed_lines(lines)
    present = lines.select(feed_col().alias("feed")).where(F.col("feed").isin(list(FEEDS))).distinct()
    bad_key = F.when(~F.col("valid"),
                     F.struct(F.col("file_name"), F.col("line_no")))
    counts = (data.groupBy("feed").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.min(bad_key).alias("_first")))
    return (present.join(counts, "feed", "left").fillna(0, ["data_lines", "bad_lines"])
        .select("feed", "data_lines", "bad_lines",
                (F.col("bad_lines") == 0).alias("passed"),
                F.col("_first.file_name").alias("first_bad_file"),
                F.col("_first.line_no").alias("first_bad_line_no")))


def require_clean(lines: DataFrame) -> DataFrame:
    """Strict mode: return the per-feed report, or raise naming the first
    bad line of the first failing feed."""
    report = strict_report(lines)
    failing = report.where(~F.col("passed")).orderBy("feed").limit(1).collect()
    if failing:
        r = failing[0]
        raise BadLinesError(
            f"feed {r['feed']}: {r['bad_lines']} bad line(s); first at "
            f"{r['first_bad_file']}:{r['first_bad_line_no']}")
    return report


def label_projection(lines: DataFrame) -> DataFrame:
    """The label field by position on each line's own width: the last field
    for click files, the second to last for booking files."""
    data = split_fields(drop_headers(lines).withColumn("feed", feed_col()))
    data = data.where(F.col("feed").isin(list(FEEDS)))
    is_click = F.col("feed").isin([f for f, lay in FEEDS.items() if lay is CLICK])
    from_end = F.when(is_click, F.lit(1)).otherwise(F.lit(2))
    pos = F.col("n_fields") - from_end
    text = F.when(pos >= 0, F.get(F.col("fields"), pos))
    return data.select(
        "file_name", "line_no", text.alias("label_text")
    ).withColumn("label", decimal_value("label_text")).withColumn(
        "label_ok", F.coalesce(is_binary_label("label"), F.lit(False)))


def feature_range(lines: DataFrame) -> DataFrame:
    """The contiguous feature fields of each line as text, by the line's own
    width: fields 6..n-1 of click files, 5..n-2 of booking files."""
    data = split_fields(drop_headers(lines).withColumn("feed", feed_col()))
    data = data.where(F.col("feed").isin(list(FEEDS)))
    is_click = F.col("feed").isin([f for f, lay in FEEDS.items() if lay is CLICK])
    start = F.when(is_click, F.lit(CLICK.skip + 1)).otherwise(F.lit(BOOKING.skip + 1))
    length = F.greatest(F.col("n_fields") - F.lit(6), F.lit(0))
    return data.select("file_name", "line_no", "n_fields",
                       F.slice("fields", start, length).alias("features_text"))
