"""Column expressions for decoding, tokenizing and line-splitting text.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so the work stays inside whole-stage code generation and never
crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII separators between tokens: space, tab, LF, CR, vertical tab
# (U+000B) and form feed (U+000C). Everything else, punctuation, no-break
# spaces, byte-order marks and U+FFFD included, belongs to a token.
SEPARATOR_CLASS = "[ \\t\\n\\r\\x0B\\f]"
SEPARATOR_RUN = SEPARATOR_CLASS + "+"
TOKEN_RUN = "[^ \\t\\n\\r\\x0B\\f]+"

# A line ends at CRLF, a lone LF or a lone CR.
LINE_END = "\\r\\n|\\n|\\r"


def decode_utf8(content: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD.

    NULL content reads as the empty string, so unreadable files behave like
    zero-byte files.
    """
    return F.coalesce(F.make_valid_utf8(content.cast("string")), F.lit(""))


def tokenize(text: Column) -> Column:
    """Array of the maximal runs of non-separator characters, in text order.

    No case folding, stemming or Unicode normalisation. NULL text gives an
    empty array. Extracting the runs directly is faster than splitting on
    separator runs and dropping the empty pieces at the ends.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_RUN), 0)


def split_lines(text: Column) -> Column:
    """Array of the lines of ``text`` without their line ends.

    A final line end does not start an extra empty line and empty text has no
    lines; blank and white-space-only lines are kept as they are.
    """
    t = F.coalesce(text, F.lit(""))
    # \z is the very end of the text; $ would also match before a
    # final line end and so drop a trailing blank line.
    stripped = F.regexp_replace(t, "(" + LINE_END + ")\\z", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, LINE_END, -1)
    )


def strip_one_trailing_cr(line: Column) -> Column:
    """Removes a single carriage return left at the end of a saved line."""
    return F.regexp_replace(line, "\\r\\z", "")


def trim_ascii_space(s: Column) -> Column:
    """Removes leading and trailing ASCII white space only."""
    return F.regexp_replace(s, "^" + SEPARATOR_RUN + "|" + SEPARATOR_RUN + "\\z", "")


def hex_md5(s: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of a string."""
    return F.md5(s.cast("binary"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NaN when both are zero (0/0).

    Spark in ANSI mode raises on a zero divisor, so the zero case is spelled
    out; a positive numerator over zero never arises for counts.
    """
    return F.when(den == 0, F.lit(float("nan"))).otherwise(
        num.cast("double") / den.cast("double")
    )


def f1_score(precision: Column, recall: Column) -> Column:
    """Harmonic mean; NaN when either input is NaN or both are zero."""
    total = precision + recall
    return F.when(total == 0, F.lit(float("nan"))).otherwise(
        F.lit(2.0) * precision * recall / total
    )
