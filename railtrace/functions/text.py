"""Text helpers for logger exports: Windows-1252 decoding and CSV field splitting.

Both are built-in Spark expressions. Decoding reads the bytes as ISO-8859-1,
which maps every byte to the code point of the same value, then translates the
32 code points 0x80-0x9F to their Windows-1252 characters. Bytes Windows-1252
leaves undefined become U+FFFD, the replacement character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"

# Code points ISO-8859-1 gives bytes 0x80-0x9F, and the Windows-1252 characters
# of the same bytes (U+FFFD where the code page defines none), from the codec.
_C1_BYTES = bytes(range(0x80, 0xA0))
LATIN1_C1 = _C1_BYTES.decode("latin-1")
CP1252_C1 = _C1_BYTES.decode("cp1252", errors="replace")

# One CSV field after its comma: a double-quoted field (a doubled quote inside
# stands for one quote) or a run of non-comma characters. Lines are matched
# with a comma put in front, so every match consumes its comma and an empty
# first field cannot shift the others. The possessive repeats never step back,
# which keeps the stack flat however many quotes a field holds.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

# Cells that stand for a missing value.
NULL_TOKENS = ("", "NA", "NaN")

# Device time: 'YYYY-MM-DD HH:MM:SS' with an optional fraction of a second.
DEVICE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"

# A plain decimal number, optionally signed, with optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def is_decimal(cell: Column) -> Column:
    """Whether a cell is a plain number; casts would also accept suffixes such as in ``12f``."""
    return F.trim(cell).rlike(DECIMAL_NUMBER)


def decode_cp1252(raw: Column) -> Column:
    """Decode Windows-1252 bytes; undefined bytes become U+FFFD."""
    return F.translate(F.decode(raw, "ISO-8859-1"), LATIN1_C1, CP1252_C1)


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(line, r"\r\z", "")


def count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes and undouble inner ones; other fields unchanged."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv(line: Column) -> Column:
    """The fields of one CSV line as ``array<string>``, in order."""
    framed = F.concat(F.lit(","), line)
    return F.transform(F.regexp_extract_all(framed, F.lit(CSV_FIELD), F.lit(1)), unquote)


def is_null_token(cell: Column) -> Column:
    return cell.isin(*NULL_TOKENS)
