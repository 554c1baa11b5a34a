"""Text helpers: row keys, names, month labels, UUID shape and version order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical lower-case UUID text: 8-4-4-4-12 hexadecimal digits.
UUID_TEXT = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# A version made of integer parts, with one optional leading 'v'.
NUMERIC_VERSION = r"^v?[0-9]+(\.[0-9]+)*\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_key(*cols: Column | str) -> Column:
    """Key columns rendered as text and joined with '|', an empty part for NULL."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])


def month_label(ts: Column | str) -> Column:
    return F.date_format(col(ts), "yyyy-MM")


def full_name(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """'first middle last', skipping a NULL middle name; NULL when first or last is NULL."""
    middle_part = F.coalesce(F.concat(col(middle), F.lit(" ")), F.lit(""))
    return F.concat(col(first), F.lit(" "), middle_part, col(last))


def is_uuid(c: Column | str) -> Column:
    return col(c).rlike(UUID_TEXT)


def version_order(version: Column | str) -> list[Column]:
    """Sort keys that order versions by their integer parts.

    'v1.4.0' < 'v1.10.0' < 'v2.0.0'; a prefix sorts first; versions that are
    not all digits come after every numeric one, in binary text order.
    """
    v = col(version)
    numeric = v.rlike(NUMERIC_VERSION)
    parts = F.transform(F.split(F.regexp_replace(v, "^v", ""), r"\."),
                        lambda p: p.cast("decimal(38,0)"))
    return [F.when(numeric, F.lit(0)).otherwise(F.lit(1)),
            F.when(numeric, parts),
            v]


def normalized(c: Column | str) -> Column:
    """Text with surrounding white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", ""))
