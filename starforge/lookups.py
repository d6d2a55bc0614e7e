"""Value lookups that the cleansing rules apply as whole-value replacements."""

from __future__ import annotations

# City spellings replaced by the city name the warehouse uses.
CITY_NAMES = {
    "Louisville/Jefferson": "Louisville",
}

# Inverted or long-form country names replaced by the short form (merchant rule).
COUNTRY_NAMES = {
    "Tanzania, United Republic of": "United Republic of Tanzania",
    "Taiwan, Province of China": "Taiwan",
    "Palestine, State of": "State of Palestine",
    "Korea, Republic of": "Korea",
    "Congo, Democratic Republic of the": "Congo",
}

# Staff and user addresses map one more inverted name than merchant addresses.
COUNTRY_NAMES_WITH_MOLDOVA = {
    **COUNTRY_NAMES,
    "Moldova, Republic of": "Republic of Moldova",
}

# Misspelled or overlapping product types replaced by the catalog's type names.
PRODUCT_TYPES = {
    "cosmetic": "cosmetics",
    "technology": "electronics and technology",
    "toolss": "tools",
    "school supplies": "stationary and school supplies",
    "stationary": "stationary and school supplies",
}

# Product type given to catalog rows that have none.
DEFAULT_PRODUCT_TYPE = "others"

# The default member of the campaign dimension, used by fact rows without a campaign.
NO_CAMPAIGN = ("CAMPAIGN00000", "No Campaign", "No Campaign", "0%")
NO_CAMPAIGN_ID = NO_CAMPAIGN[0]

# Discount unit spellings, replaced by '%' one after the other in this order.
DISCOUNT_SPELLINGS = ["pct", "%%", "percent"]

# Quantity unit spellings replaced by 'Pieces', longest alternative first.
QUANTITY_SPELLINGS = ["pieces", "piece", "pcs", "PCs", "PC", "px"]
QUANTITY_UNIT = "Pieces"

# Pool of numbers handed to repeated user ids (inclusive bounds).
FREE_ID_LOW = 10000
FREE_ID_HIGH = 99999
