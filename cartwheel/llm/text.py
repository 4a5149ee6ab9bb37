"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words and are stripped from lines.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def ascii_folded(text: Column) -> Column:
    """A key that is equal for texts differing only in the case of A-Z.

    The UTF-8 bytes are read as one character each and lower-cased. That maps
    A-Z to a-z; of the other bytes it changes only leading ones, and these
    stay distinguishable by the number of bytes that follow. The result is
    for hashing and comparing, not for reading, and is several times faster
    to make than a lower-casing of the characters themselves.
    """
    return F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))


def words(text: Column) -> Column:
    """The runs of characters other than :data:`BLANKS`; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def row_key(*columns: Column) -> Column:
    """A 128-bit key of a row's id and text, for joining results back to rows.

    Works where ids are null or repeated: rows share a key only if they agree
    in all the columns, and then they share all that is derived from these.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("\x01")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x00", *parts)))


def whole_row(df) -> Column:
    """All columns of ``df`` as one struct, safe from name clashes."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])
