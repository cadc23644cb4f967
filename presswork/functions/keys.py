"""Deterministic surrogate keys.

Every migrated row gets a UUID version 5 derived from its table name and its
legacy id, so reloading the same snapshot produces the same keys on every run
and every partitioning, and child tables can compute their parent's key
without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard DNS namespace of RFC 4122, used as the default key namespace.
DEFAULT_NAMESPACE = "6ba7b810-9dad-11d1-80b4-00c04fd430c8"


def uuid5(name: Column, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """RFC 4122 UUID version 5 of a UTF-8 name, lower-case with dashes.

    SHA-1 over namespace bytes + name bytes, then the version nibble is set to
    5 and the two variant bits to 10. A NULL name gives NULL. The digest is
    referenced only outside conditionals, so Spark computes it once per row.
    """
    ns = F.unhex(F.lit(namespace.replace("-", "")))
    h = F.sha1(F.concat(ns, F.encode(name, "UTF-8")))
    nibble = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant = F.element_at(F.array(*[F.lit(x) for x in "89ab"]), nibble % 4 + 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-5"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def usable_id(legacy: Column) -> Column:
    """True when a legacy id can be keyed: not NULL, 0, blank, 'None' or 'null'."""
    s = F.trim(legacy.cast("string"))
    return legacy.isNotNull() & ~s.isin("0", "", "None", "null")


def legacy_key(table: str, legacy: Column, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """Key of ``table`` row with this legacy id; NULL for an unusable id."""
    name = F.concat(F.lit(table + ":"), F.when(usable_id(legacy), legacy.cast("string")))
    return uuid5(name, namespace)
