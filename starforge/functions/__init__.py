"""Column -> Column cleansing expressions, all evaluated inside the JVM."""

from starforge.functions.dates import (instant_wall_clock, is_valid_date_text,
                                       is_valid_timestamp_text, ntz_micros, parse_timestamp,
                                       utc_instant, week_start, year_week)
from starforge.functions.ids import (bump_last_five, extract_digits, pad_id, replace_suffix,
                                     zero_pad)
from starforge.functions.money import flag_label, format_price, price_decimal
from starforge.functions.places import (ascii_fold, merchant_country, repair_mojibake,
                                        staff_country, standardize_city, user_country)
from starforge.functions.text import (capitalize_first, clean_company_name, map_values,
                                      normalize_discount, normalize_phone, normalize_quantity,
                                      quantity_unit, standardize_street, strip_parenthetical,
                                      title_case, underscores_to_spaces)

__all__ = [
    "instant_wall_clock", "ntz_micros", "utc_instant",
    "ascii_fold", "bump_last_five", "capitalize_first", "clean_company_name",
    "extract_digits", "flag_label", "format_price", "is_valid_date_text",
    "is_valid_timestamp_text", "map_values", "merchant_country", "normalize_discount",
    "normalize_phone", "normalize_quantity", "pad_id", "parse_timestamp", "price_decimal",
    "quantity_unit", "repair_mojibake", "replace_suffix", "staff_country",
    "standardize_city", "standardize_street", "strip_parenthetical", "title_case",
    "underscores_to_spaces", "user_country", "week_start", "year_week", "zero_pad",
]
