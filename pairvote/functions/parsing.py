"""Column expressions that turn a comma-delimited vote line into fields.

The format has no header, quoting or escaping: every comma splits. Two readings exist.

* strict: the text-path reading. Trailing empty pieces are dropped (as a JVM
  ``String.split`` does) and a line left with fewer than three pieces is an error.
* lenient: the catalog-table reading. Missing pieces and pieces that are exactly
  ``\\N`` become NULL, empty pieces stay empty strings.

All helpers are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text-table spelling of NULL.
NULL_TOKEN = "\\N"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Drop one trailing carriage return, left behind by CRLF exports."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def split_fields(line, sep: str = ",") -> Column:
    """All pieces of a line split on every separator, trailing empty pieces kept."""
    return F.split(_col(line), _regex_escape(sep), -1)


def split_fields_strict(line, sep: str = ",") -> Column:
    """Pieces as a JVM ``String.split`` gives them: trailing empty pieces dropped. ``sep`` is one character."""
    return F.split(F.rtrim(_col(line), F.lit(sep)), _regex_escape(sep), -1)


def field_at(array, i: int) -> Column:
    """Zero-based element of an array; NULL when the array is shorter."""
    return F.get(_col(array), i)


def lenient_field(pieces, i: int) -> Column:
    """Piece ``i`` of a lenient parse: NULL when missing or exactly ``\\N``."""
    piece = field_at(pieces, i)
    return F.when(piece == F.lit(NULL_TOKEN), F.lit(None).cast("string")).otherwise(piece)


def strict_piece_count(line, sep: str = ",") -> Column:
    """Number of pieces left after dropping trailing empty ones (0 for an all-separator line)."""
    line = _col(line)
    return F.when(
        F.rtrim(line, F.lit(sep)) == F.lit(""),
        F.when(line == F.lit(""), F.lit(1)).otherwise(F.lit(0)),
    ).otherwise(F.size(split_fields_strict(line, sep)))


# Problems a landed line can have, in the order they are checked.
PROBLEM_BLANK = "blank"
PROBLEM_FIELDS = "fields"
PROBLEM_ID = "id"
PROBLEM_SIDE = "side"

# A well-formed item id: exactly 11 characters from A-Z, a-z, 0-9, '-' and '_'.
ITEM_ID_PATTERN = r"\A[A-Za-z0-9_-]{11}\z"
# The two winning sides a clean vote may name.
SIDES = ("left", "right")


def line_problem(line) -> Column:
    """First problem of a line (after one trailing CR is dropped), or NULL when clean.

    blank: the line is empty; fields: splitting on every comma does not give exactly
    three pieces; id: piece 1 or 2 is not a well-formed item id; side: piece 3 is
    not exactly ``left`` or ``right``.
    """
    text = strip_cr(line)
    pieces = split_fields(text)
    return (
        F.when(text == F.lit(""), F.lit(PROBLEM_BLANK))
        .when(F.size(pieces) != 3, F.lit(PROBLEM_FIELDS))
        .when(
            ~F.get(pieces, 0).rlike(ITEM_ID_PATTERN) | ~F.get(pieces, 1).rlike(ITEM_ID_PATTERN),
            F.lit(PROBLEM_ID),
        )
        .when(~F.get(pieces, 2).isin(*SIDES), F.lit(PROBLEM_SIDE))
    )
