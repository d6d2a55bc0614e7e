"""Text cleansing expressions.  Every function maps a Column to a Column, runs inside
the JVM (no Python per row) and returns NULL for NULL input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.lookups import DISCOUNT_SPELLINGS, QUANTITY_SPELLINGS, QUANTITY_UNIT

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_REST = 1 << 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(token: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(token, 1, 1)), F.lower(F.substring(token, 2, _REST)))


_MARK = "\u0001 "


def _title_case_by_runs(c: Column) -> Column:
    runs = F.regexp_extract_all(c, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    fixed = F.transform(
        runs, lambda r: F.when(r.rlike(f"^[{_CASED}]"), capitalize_first(r)).otherwise(r))
    return F.array_join(fixed, "")


def title_case(c: Column | str) -> Column:
    """Title case with the rule of Python's ``str.title``.

    A cased letter is upper-cased when the character before it is not a cased letter
    and lower-cased otherwise, so ``men's t-shirt 3d`` becomes ``Men'S T-Shirt 3D``.
    Spark's ``initcap`` only starts words after spaces, so a space-ended marker is
    put after every non-cased character, ``initcap`` capitalizes the letter after
    each marker, and the markers are removed -- three code-generated string
    operations.  Text that already holds the marker is cased run by run instead.
    """
    c = _col(c)
    marked = F.regexp_replace(c, f"([^{_CASED}])", "$1" + _MARK)
    fast = F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))
    return F.when(F.instr(c, _MARK[0]) > 0, _title_case_by_runs(c)).otherwise(fast)


def standardize_street(c: Column | str) -> Column:
    """Normalize a street line token by token.

    Split on runs of whitespace; a token of ASCII digits becomes its integer value
    left-padded with zeros to at least five digits (``0000012`` -> ``00012``,
    ``42`` -> ``00042``, ``123456`` stays); every other token gets one capital and a
    lower-case rest.  Tokens are joined by single spaces.
    """
    tokens = F.filter(F.split(_col(c), r"(?U)\s+"), lambda t: t != "")

    def fix(t: Column) -> Column:
        stripped = F.regexp_replace(t, "^0+(?=[0-9])", "")
        padded = F.lpad(stripped, F.greatest(F.lit(5), F.length(stripped)), "0")
        return F.when(t.rlike("^[0-9]+$"), padded).otherwise(capitalize_first(t))

    return F.array_join(F.transform(tokens, fix), " ")


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement; values missing from ``mapping`` pass through."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == old, F.lit(new)) if out is None else out.when(c == old, F.lit(new)))
    return c if out is None else out.otherwise(c)


def normalize_discount(c: Column | str) -> Column:
    """Replace ``pct``, then ``%%``, then ``percent`` by ``%`` (case-sensitive, literal).

    ``10pct``, ``10%%`` and ``10percent`` give ``10%``; ``10 percent`` gives ``10 %``;
    ``10PCT`` is left alone.
    """
    out = _col(c)
    for spelling in DISCOUNT_SPELLINGS:
        out = F.replace(out, F.lit(spelling), F.lit("%"))
    return out


def normalize_quantity(c: Column | str) -> Column:
    """Replace the unit spellings of a quantity by ``Pieces`` in one left-to-right pass.

    Case-sensitive, longest alternative first: ``4PCs`` and ``4px`` give
    ``4Pieces``, ``6 pieces`` gives ``6 Pieces`` and ``2pc`` stays as it is.
    """
    return F.regexp_replace(_col(c), "|".join(QUANTITY_SPELLINGS), QUANTITY_UNIT)


def quantity_unit(c: Column | str) -> Column:
    """The unit part of a quantity: the text after its leading ASCII digits."""
    return F.regexp_replace(_col(c), "^[0-9]+", "")


def clean_company_name(c: Column | str) -> Column:
    """Remove every literal ``.com`` and then turn ``, Inc`` into `` Inc``."""
    return F.replace(F.replace(_col(c), F.lit(".com"), F.lit("")), F.lit(", Inc"), F.lit(" Inc"))


def underscores_to_spaces(c: Column | str) -> Column:
    """Replace each ``_`` by a space."""
    return F.translate(_col(c), "_", " ")


def strip_parenthetical(c: Column | str) -> Column:
    """Remove the span from the first ``(`` to the last ``)`` and the whitespace before it.

    ``Cocos (Keeling) Islands`` gives ``Cocos Islands``; ``A (x) B (y) C`` gives ``A C``.
    """
    return F.regexp_replace(_col(c), r"(?U)\s*\(.*\)", "")


def normalize_phone(c: Column | str) -> Column:
    """Keep the digits, drop one leading ``1`` and prefix ``+``.

    ``1-202-555-0100`` and ``(202) 555.0100`` give ``+2025550100``; extension digits
    stay; an empty value gives ``+``.
    """
    digits = F.regexp_replace(_col(c), r"(?U)\D", "")
    return F.concat(F.lit("+"), F.regexp_replace(digits, "^1", ""))
