"""Country-name repair: mojibake, diacritics and the per-table country rules."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.text import _col, map_values, strip_parenthetical
from starforge.lookups import CITY_NAMES, COUNTRY_NAMES, COUNTRY_NAMES_WITH_MOLDOVA


def repair_mojibake(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 (``CuraÃ§ao`` -> ``Curaçao``).

    Text made only of Latin-1 characters is turned back into its Latin-1 bytes; when
    those bytes are valid UTF-8 the decoded text is returned, otherwise the input
    passes through unchanged (so correctly encoded accents are kept).
    """
    c = _col(c)
    only_latin1 = c.rlike("^[\\x00-\\xff]*$")
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    return F.when(only_latin1, F.coalesce(decoded, c)).otherwise(c)


# Latin letters that have no canonical decomposition, with their plain spelling.
_SPECIAL_LATIN = {
    "ß": "ss", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "Þ": "Th", "þ": "th",
    "Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ħ": "H", "ħ": "h", "ı": "i", "‘": "'", "’": "'", "“": '"', "”": '"',
}


def _decomposable_latin() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for the Latin blocks, derived from the
    Unicode canonical decompositions: a letter qualifies when it decomposes into an
    ASCII letter followed only by combining marks."""
    src, dst = [], []
    blocks = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in blocks:
        ch = chr(cp)
        parts = unicodedata.normalize("NFD", ch)
        if len(parts) > 1 and parts[0].isascii() and parts[0].isalpha() and all(
                unicodedata.combining(p) for p in parts[1:]):
            src.append(ch)
            dst.append(parts[0])
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _decomposable_latin()


def ascii_fold(c: Column | str) -> Column:
    """Remove diacritics from Latin letters (``Curaçao`` -> ``Curacao``,
    ``Åland`` -> ``Aland``) and spell special Latin letters in ASCII (``ß`` -> ``ss``).
    Other scripts pass through."""
    out = F.translate(_col(c), _FOLD_SRC, _FOLD_DST)
    for old, new in _SPECIAL_LATIN.items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def standardize_city(c: Column | str) -> Column:
    """Apply the city lookup (``Louisville/Jefferson`` -> ``Louisville``)."""
    return map_values(c, CITY_NAMES)


def staff_country(c: Column | str) -> Column:
    """Staff rule: repair mojibake, strip the parenthetical, map the six inverted names."""
    return map_values(strip_parenthetical(repair_mojibake(c)), COUNTRY_NAMES_WITH_MOLDOVA)


def merchant_country(c: Column | str) -> Column:
    """Merchant rule: as the staff rule but without the Moldova mapping."""
    return map_values(strip_parenthetical(repair_mojibake(c)), COUNTRY_NAMES)


def user_country(c: Column | str) -> Column:
    """User rule: fold diacritics (no mojibake repair), strip the parenthetical,
    map the six inverted names."""
    return map_values(strip_parenthetical(ascii_fold(c)), COUNTRY_NAMES_WITH_MOLDOVA)
