"""Converters from loose legacy text to typed columns.

The legacy system stores almost everything as text. These expressions turn
that text into typed values the same way for every table, staying inside
Spark's native expressions so they run in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as whitespace, as a Java regex class.
WHITESPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Text values that stand for "no value" in the legacy data.
NULL_WORDS = ("", "None", "null")

# Lower-cased flag texts that mean true.
TRUE_WORDS = ("1", "true", "t", "yes", "s", "sim", "2")

# Lower-cased flag texts that mean "no value".
NULL_FLAG_WORDS = ("", "none", "null")

_NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode, not only spaces)."""
    return F.regexp_replace(_col(c).cast("string"), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def clean_string(c: Column | str) -> Column:
    """Trimmed text; '', 'None' and 'null' (case-sensitive) become NULL."""
    s = strip_ws(c)
    return F.when(~s.isin(*NULL_WORDS), s)


def to_bool(c: Column | str) -> Column:
    """Truth value of flag text; blank, 'none', 'null' and NULL give NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s.isin(*NULL_FLAG_WORDS), F.lit(None).cast("boolean")).otherwise(
        s.isin(*TRUE_WORDS)
    )


def to_flag(c: Column | str, default: bool = False) -> Column:
    """Flag text as a non-NULL boolean; missing values take ``default``."""
    return F.coalesce(to_bool(c), F.lit(default))


def to_int(c: Column | str, dtype: str = "int") -> Column:
    """Number text truncated toward zero; junk gives NULL."""
    s = F.lower(strip_ws(c))
    return F.when(s.rlike(_NUMBER_SHAPE), s.try_cast("double").try_cast(dtype))


def to_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Keep digits, '.', ',' and '-', read a comma as the decimal point.

    '8%' gives 8, 'R$ 12,50' gives 12.50; '1.234,56' is ambiguous and gives NULL.
    """
    # Blank, 'None' and 'null' keep no character, and an empty text casts to NULL.
    digits = F.regexp_replace(_col(c).cast("string"), r"[^0-9.,\-]", "")
    return F.translate(digits, ",", ".").try_cast(f"decimal({precision},{scale})")


def _number_marks(c: Column | str) -> Column:
    return F.regexp_replace(_col(c).cast("string"), r"[^0-9.,\-]", "")


def has_open_mark(c: Column | str) -> Column:
    """True for numbers such as '1.234', whose only mark may separate thousands or decimals."""
    return F.coalesce(_number_marks(c).rlike(r"^-?[1-9][0-9]{0,2}[.,][0-9]{3}$"), F.lit(False))


def decimal_mark(c: Column | str) -> Column:
    """The decimal mark, ',' or '.', that a number's text proves; NULL when it proves none.

    Of two different marks the last one is the decimal mark. A mark that is
    repeated separates thousands, so the other one is. A single mark is the
    decimal mark unless exactly one group of three digits follows it.
    """
    s = _number_marks(c)
    commas, points = F.regexp_count(s, F.lit(",")), F.regexp_count(s, F.lit(r"\."))
    last = F.regexp_extract(s, r"([.,])[^.,]*$", 1)
    repeated = F.when(commas > 1, ".").otherwise(",")
    one_kind = F.when(commas + points > 1, repeated).when(~has_open_mark(c), last)
    return F.when(commas + points > 0, F.when((commas > 0) & (points > 0), last).otherwise(one_kind))


def to_decimal_by_mark(c: Column | str, mark: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal of text that may separate thousands: '1.234,56' gives 1234.56.

    ``mark`` is the decimal mark of texts that prove none themselves; where it
    is NULL too, a comma or point is read as the decimal mark.
    """
    s, own = _number_marks(c), F.coalesce(decimal_mark(c), mark)
    plain = F.when(own == ",", F.translate(s, ",.", ".")).when(own == ".", F.translate(s, ",", "")).otherwise(F.translate(s, ",", "."))
    return plain.try_cast(f"decimal({precision},{scale})")


def to_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal amount that is never NULL or negative (those become 0)."""
    d = to_decimal(c, precision, scale)
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    return F.coalesce(F.greatest(d, zero), zero)


def to_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd[ HH:mm:ss]' with an optional 'T' and trailing 'Z'.

    Zero dates, impossible dates and every other shape give NULL.
    """
    s = strip_ws(c)
    norm = F.regexp_replace(F.regexp_replace(s, "Z$", ""), "T", " ")
    ok = s.rlike(_TIMESTAMP_SHAPE) & ~s.startswith("0000-00-00")
    return F.when(ok, norm.try_cast("timestamp_ntz"))


def to_timestamp_strict(c: Column | str) -> Column:
    """Only 'yyyy-MM-dd HH:mm:ss'; anything else gives NULL."""
    s = _col(c).cast("string")
    ok = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & ~s.startswith("0000")
    return F.when(ok, s.try_cast("timestamp_ntz"))


def first_digit_run(c: Column | str) -> Column:
    """The first run of digits in the text as an int, NULL when there is none."""
    run = F.regexp_extract(_col(c).cast("string"), r"([0-9]+)", 1)
    return F.when(run != "", run.try_cast("int"))


def join_name(first: Column | str, last: Column | str) -> Column:
    """Two name parts joined by one space, a NULL part skipped; blank gives NULL."""
    s = F.trim(F.concat_ws(" ", _col(first), _col(last)))
    return F.when(s != "", s)
