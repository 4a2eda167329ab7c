"""Text cleaning expressions for listing and review columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character above U+007F (Java regex; a supplementary character is one match).
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
# Literal escape text left by a broken export: a backslash, `x` and two decimal digits.
BYTE_ESCAPE_PATTERN = r"\\x[0-9]{2}"


def strip_non_ascii(c: Column) -> Column:
    """Delete characters above U+007F, then literal ``\\xNN`` escapes with decimal NN.

    The second pass runs once, left to right, over non-overlapping matches, so
    ``\\x83\\xc3`` becomes ``\\xc3`` and ``a\\xé83b`` becomes ``ab``. NULL stays
    NULL; control characters and case are kept.

    Most values are plain ASCII without escape text, so each regex runs only
    when a cheap byte-level test says it can change something: a value whose
    UTF-8 byte length equals its character count is pure ASCII, and the escape
    pass needs a backslash-x. This keeps the common case free of regex work.
    """
    ascii_text = F.when(F.octet_length(c) == F.length(c), c).otherwise(F.regexp_replace(c, NON_ASCII_PATTERN, ""))
    return (F.when(ascii_text.contains("\\x"), F.regexp_replace(ascii_text, BYTE_ESCAPE_PATTERN, ""))
             .otherwise(ascii_text))


def literal_newlines_to_pipe(c: Column) -> Column:
    """Replace the two characters backslash-n with ``|``."""
    return F.replace(c, F.lit("\\n"), F.lit("|"))


def line_breaks_to_space(c: Column) -> Column:
    """Turn each real line break (CR LF or LF) into one space."""
    return F.regexp_replace(c, r"\r?\n", " ")


def commas_to_hash(c: Column) -> Column:
    """Replace every comma with ``#`` (review payloads are stored this way)."""
    return F.translate(c, ",", "#")
