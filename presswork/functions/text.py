"""Cleaning of human text: encoding damage, entities, escapes, noise, contacts.

Everything is a native Spark expression except HTML entity decoding, which
needs the full HTML5 entity table; that one step is an Arrow-batched pandas
UDF around the standard library's ``html.unescape``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from presswork.functions.convert import WHITESPACE, clean_string

# A mojibake hint: Ã, Â or â followed by any character, or the replacement character.
MOJIBAKE_HINT = r"(?s)[ÃÂâ].|\uFFFD"

# Text made only of characters that have a latin1 byte.
LATIN1_ONLY = r"^[\x00-\xff]*\z"

# E-mail addresses inside names.
EMAIL_PATTERN = r"(?U)\b[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}\b"

# Phone numbers: optional '+', a digit, seven or more digits, spaces or ().-, a final digit.
PHONE_PATTERN = r"(?U)\+?\d[\d\s().\-]{7,}\d"

# Characters stripped from both ends of cleaned text.
EDGE_CHARS = r"[ \-_/|,;.]"

# Columns whose values are names, which also get contact scrubbing.
NAME_COLUMNS = ("nome", "sobrenome", "razao_social", "fantasia", "titulo")

# Other columns of human text, cleaned without contact scrubbing.
OTHER_TEXT_COLUMNS = (
    "descricao", "obs", "obs_interna", "motivo", "regra", "cargo", "bairro", "cidade",
    "estado", "logradouro", "complemento", "metodo_titulo",
)


def latin1_reread(c: Column) -> Column:
    """The text's characters read back as latin1 bytes and decoded as UTF-8.

    NULL when a character has no latin1 byte or the bytes are not valid UTF-8.
    """
    return F.when(
        c.rlike(LATIN1_ONLY), F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    )


def repair_mojibake(c: Column) -> Column:
    """Undo UTF-8 that was read as latin1, only where the repair is exact.

    Text such as 'SÃO PAULO' has a hint but does not decode, so it stays.
    """
    return F.when(c.rlike(MOJIBAKE_HINT), F.coalesce(latin1_reread(c), c)).otherwise(c)


def repair_mojibake_lossy(c: Column) -> Column:
    """Undo UTF-8 that was read as latin1, also where some of it is damaged beyond repair.

    Characters without a latin1 byte and bytes that are no UTF-8 are dropped,
    so 'SÃO JoÃ£o' gives 'SO João'. A text of which nothing would be left stays.
    """
    bytes_left = F.encode(F.regexp_replace(c, r"[^\x00-\xff]", ""), "ISO-8859-1").cast("string")
    read = F.replace(F.make_valid_utf8(bytes_left), F.lit("\uFFFD"), F.lit(""))
    return F.when(c.rlike(MOJIBAKE_HINT) & (read != ""), read).otherwise(c)


def mojibake_repaired(c: Column) -> Column:
    """True when :func:`repair_mojibake` changes the value."""
    return F.coalesce(c.rlike(MOJIBAKE_HINT) & latin1_reread(c).isNotNull() & (latin1_reread(c) != c), F.lit(False))


@F.pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references (the full HTML5 named set)."""
    has_ref = s.str.contains("&", regex=False, na=False)
    if not has_ref.any():
        return s
    out = s.copy()
    out[has_ref] = s[has_ref].map(html.unescape)
    return out


def collapse_ws(c: Column) -> Column:
    """Whitespace runs to one space, ends trimmed."""
    return F.trim(F.regexp_replace(c, rf"{WHITESPACE}+", " "))


def scrub_contacts(c: Column) -> Column:
    """Replace e-mail addresses, then phone numbers, with a space."""
    return F.regexp_replace(F.regexp_replace(c, EMAIL_PATTERN, " "), PHONE_PATTERN, " ")


def clean_text(c: Column | str, name_like: bool = False) -> Column:
    """The full cleaning of one human-text value.

    In order: trim and NULL words; exact mojibake repair; HTML entities;
    backslashes before quotes; control characters to spaces; runs of three or
    more '*' to a space; for names, e-mails then phones to spaces; whitespace
    runs to one space; ' -_/|,;.' stripped from both ends; empty gives NULL.
    """
    s = clean_string(c)
    s = repair_mojibake(s)
    s = html_unescape(s)
    s = F.regexp_replace(s, r"\\+'", "'")
    s = F.regexp_replace(s, r'\\+"', '"')
    s = F.regexp_replace(s, r"[\x00-\x1f\x7f]", " ")
    s = F.regexp_replace(s, r"\*{3,}", " ")
    if name_like:
        s = scrub_contacts(s)
    s = F.regexp_replace(s, rf"{WHITESPACE}+", " ")
    s = F.regexp_replace(s, rf"^{EDGE_CHARS}+|{EDGE_CHARS}+$", "")
    return F.when(s != "", s)


# Symbols that mark a damaged product title.
TITLE_SYMBOLS = r"[Ã%@_$]"


def strip_symbols(c: Column) -> Column:
    """On text with Ã % @ _ or $: exact repair, symbols to spaces, spacing collapsed."""
    repaired = F.coalesce(latin1_reread(c), c)
    fixed = collapse_ws(F.regexp_replace(repaired, r"[%@_$]", " "))
    return F.when(c.rlike(TITLE_SYMBOLS), fixed).otherwise(c)


def decode_mixed(b: Column) -> Column:
    """Bytes read as UTF-8 when valid, else as latin1."""
    return F.coalesce(F.try_validate_utf8(b.cast("string")), F.decode(b, "ISO-8859-1"))
