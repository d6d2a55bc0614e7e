"""Identifier expressions: restoring dropped zeros, zero padding, digit extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import _col


def pad_id(c: Column | str, prefix: str = "MERCHANT", digits: int = 4) -> Column:
    """Restore the leading zero an id lost: exactly ``prefix`` plus ``digits`` digits
    gains one ``0`` after the prefix (``MERCHANT1234`` -> ``MERCHANT01234``).
    Every other value is unchanged."""
    c = _col(c)
    short = c.rlike(f"^{prefix}[0-9]{{{digits}}}$")
    return F.when(short, F.concat(F.lit(prefix + "0"), F.substring(c, len(prefix) + 1, digits))
                  ).otherwise(c)


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad text with zeros to at least ``width`` characters; never truncates."""
    c = _col(c).cast("string")
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def extract_digits(c: Column | str) -> Column:
    """The first run of ASCII digits, or NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit("[0-9]+"))


def replace_suffix(c: Column | str, suffix: Column) -> Column:
    """Replace the last ``length(suffix)`` characters of ``c`` by ``suffix``."""
    c = _col(c)
    keep = F.greatest(F.length(c) - F.length(suffix), F.lit(0))
    return F.concat(F.substring(c, F.lit(1), keep), suffix)


def bump_last_five(c: Column | str) -> Column:
    """Replace the last five characters by that number plus one, zero-padded to five:
    ``PRODUCT00007`` -> ``PRODUCT00008``, ``PRODUCT99999`` -> ``PRODUCT100000``.
    Ids whose last five characters are not digits are left unchanged."""
    c = _col(c)
    tail = F.substring(c, -5, 5)
    number = F.when(tail.rlike("^[0-9]{5}$"), tail.cast("bigint") + 1)
    head = F.substring(c, F.lit(1), F.greatest(F.length(c) - 5, F.lit(0)))
    new = F.concat(head, F.lpad(number.cast("string"),
                                F.greatest(F.lit(5), F.length(number.cast("string"))), "0"))
    return F.when(number.isNotNull(), new).otherwise(c)
