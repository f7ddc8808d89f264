"""Column expressions over raw text lines and CSV fields.

All of these are built-in Spark expressions, so they run inside whole-stage code generation
on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma is a field separator when an even number of double quotes follows it up to the end
# of the line, i.e. when it is outside a quoted field. Possessive quantifiers keep the
# look-ahead linear in the rest of the line.
CSV_SPLIT_PATTERN = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# A comma and the field after it, in a line whose quotes are paired.
CSV_FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'

# Empty after removing leading and trailing characters with code point U+0020 or below.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"

# A decimal number: optional sign, digits with an optional point (or a point and digits),
# optional exponent. Forms such as 1076.39E0, 19., .5 and -3e-2 are numbers.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
FLAG_PATTERN = r"\A[01]\z"
POSITIVE_COUNT_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line: Column | str) -> Column:
    """The line without one final carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def has_paired_quotes(text: Column | str) -> Column:
    """True when the text holds an even number of double quotes."""
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit('"'), F.lit("")))) % 2 == 0


def split_csv_fields(line: Column | str) -> Column:
    """All fields of a CSV line, split at commas outside double quotes.

    Quote characters stay in the field text and nothing is trimmed; trailing empty fields are
    kept, and an empty line gives one empty field.

    Where quotes are paired, as nearly always, one pass from the start finds the fields. The split of
    other lines looks through the rest of the line at each comma.
    """
    l = _col(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), l), F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.when(has_paired_quotes(l), fields).otherwise(F.split(l, CSV_SPLIT_PATTERN, -1))


def unquote_field(field: Column | str) -> Column:
    """CSV value of one field: surrounding quotes removed and doubled quotes made single."""
    f = _col(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def is_blank(text: Column | str) -> Column:
    """True when the text is null or empty after trimming characters up to U+0020."""
    t = _col(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


def is_decimal_text(text: Column | str) -> Column:
    return _col(text).rlike(DECIMAL_PATTERN)


def is_integer_text(text: Column | str) -> Column:
    return _col(text).rlike(INTEGER_PATTERN)


def is_flag_text(text: Column | str) -> Column:
    return _col(text).rlike(FLAG_PATTERN)


def strip_tab_suffix(text: Column | str) -> Column:
    """Text before the first tab (cleaning jobs leave one or two tabs after each line)."""
    return F.substring_index(_col(text), "\t", 1)


def empty_to_null(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def split_at_last_tab(line: Column | str) -> tuple[Column, Column]:
    """(text before the last tab, text after it); both null when the line holds no tab."""
    l = _col(line)
    has_tab = F.instr(l, "\t") > 0
    before = F.regexp_extract(l, r"\A([\s\S]*)\t[^\t]*\z", 1)
    after = F.substring_index(l, "\t", -1)
    none = F.lit(None).cast("string")
    return F.when(has_tab, before).otherwise(none), F.when(has_tab, after).otherwise(none)


def city_of(address: Column | str) -> Column:
    """Text after the last comma of an address, unchanged; null when there is no comma."""
    a = _col(address)
    return F.when(F.instr(a, ",") > 0, F.substring_index(a, ",", -1)).otherwise(F.lit(None).cast("string"))
