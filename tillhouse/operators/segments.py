"""Edit-distance blocking with no false negatives (Li, Deng, Wang and Feng, 2011).

If two strings are within k edits and the longer is split into k + 1 segments, at least one segment
is unchanged and appears in the shorter string at nearly the same position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Blocking key: two strings need comparing only if they have rows that match on these columns.
SEGMENT_COLUMNS = ("cut_length", "segment_no", "segment")


def with_segments(df: DataFrame, text_col: str, max_edit_percent: int) -> DataFrame:
    """Add ``length`` and explode rows into segments they could share with a string at least as long.

    ``is_own`` marks the segments from splitting the row's own string. If two strings' edit distance
    is at most ``max_edit_percent`` of the longer length, one of the longer string's own segments
    matches a row of the other.
    """
    max_length = f"length * 100 DIV {100 - max_edit_percent}"
    # The edits before a segment and the edits after it each bound how far it can shift.
    min_start = (
        "greatest(0, start - segment_no, start - missing - (edits - segment_no))"
    )
    max_start = "least(length - width, start + segment_no, start - missing + (edits - segment_no))"
    substrings = f"transform(sequence(earliest, latest), at -> substr(`{text_col}`, int(at + 1), width))"
    is_own = f"missing = 0 AND segment = substr(`{text_col}`, int(start + 1), width) AS is_own"
    return (
        df.selectExpr("*", f"length(`{text_col}`) AS length")
        .selectExpr("*", f"explode(sequence(length, {max_length})) AS cut_length")
        .selectExpr("*", f"cut_length * {max_edit_percent} DIV 100 AS edits")
        .selectExpr(
            "*",
            "cut_length - length AS missing",
            "explode(sequence(0, edits)) segment_no",
        )
        .selectExpr("*", "segment_no * cut_length DIV (edits + 1) AS start")
        .selectExpr(
            "*", "int((segment_no + 1) * cut_length DIV (edits + 1) - start) AS width"
        )
        .selectExpr("*", f"{min_start} AS earliest", f"{max_start} AS latest")
        .where("earliest <= latest")
        .selectExpr("*", f"explode(array_distinct({substrings})) AS segment")
        .selectExpr(*df.columns, "length", *SEGMENT_COLUMNS, is_own)
    )


def with_empty_segment(df: DataFrame) -> DataFrame:
    """Like ``with_segments``, but emit each row once with an empty segment shared by all rows."""
    zero_exprs = ("0 AS length", "0 AS cut_length", "0 AS segment_no")
    return df.selectExpr("*", *zero_exprs, "'' AS segment", "true AS is_own")
