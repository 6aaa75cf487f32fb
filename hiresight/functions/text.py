"""Text column functions.  Every one is a JVM-side expression, so it stays
inside whole-stage code generation and works the same on batch and stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points, without trimming."""
    return F.length(_col(c))


def split_on_space(c: ColumnOrName) -> Column:
    """Split at every single space.  Runs of spaces give empty pieces, and
    case, punctuation, tabs and line breaks stay inside the pieces."""
    return F.split(_col(c), " ", -1)


def split_on_space_trailing_dropped(c: ColumnOrName) -> Column:
    """Split at single spaces and drop trailing empty pieces.

    An empty value gives one empty piece and a value made only of spaces gives
    none; leading and inner empty pieces are kept.  Null gives null.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, r" +\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_on_whitespace(c: ColumnOrName) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(c), F.lit(r"[^ \t\n\r\f]+"), 0)


def replace_newlines(c: ColumnOrName) -> Column:
    """Turn each carriage return and each line feed into one space."""
    return F.regexp_replace(_col(c), r"[\r\n]", " ")


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Turn each run of white space (space, tab, LF, CR, FF, VT) into one space.
    Nothing is trimmed."""
    return F.regexp_replace(_col(c), r"[ \t\n\r\f\u000B]+", " ")


def normalise_title(c: ColumnOrName) -> Column:
    """Lower-case, trim white space at both ends and collapse inner runs."""
    collapsed = F.regexp_replace(F.lower(_col(c)), r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | \z", "")


# One decodable \uXXXX escape: a surrogate pair, or a character outside the
# surrogate range.  A lone surrogate names no character and stays as written.
_UNICODE_ESCAPE = (r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"
                   r"|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}")

# A leftover escape run: one or more decodable \uXXXX escapes, one of the
# JSON single-character escapes, a lone backslash, or a run of plain text.
_ESCAPE_PIECES = rf'(?:{_UNICODE_ESCAPE})+|\\[nrtbf"\\]|\\|[^\\]+'


def resolve_escapes(c: ColumnOrName) -> Column:
    """Resolve leftover JSON-style escapes in already-decoded text.

    ``\\uXXXX`` (surrogate pairs joined), ``\\n``, ``\\r``, ``\\t``, ``\\b``,
    ``\\f``, ``\\"`` and ``\\\\`` become the characters they name; any other
    backslash stays as written.  Each escape piece is decoded by Spark's own
    JSON reader, so the work stays in the JVM.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(_ESCAPE_PIECES), 0)
    decoded = F.transform(
        pieces,
        lambda p: F.when(
            p.startswith("\\") & (F.length(p) > 1),
            F.coalesce(
                F.from_json(F.concat(F.lit('["'), p, F.lit('"]')), "array<string>")[0],
                p,
            ),
        ).otherwise(p),
    )
    return F.when(F.instr(c, "\\") == 0, c).otherwise(F.array_join(decoded, ""))
