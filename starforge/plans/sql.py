"""Reference SQL (DuckDB dialect) for the warehouse tables and reports.

Each constant states, over views named like the feeds, what one job returns; the
tests run it in DuckDB and compare with the Spark job.  Shared table definitions are
composed from the CTE fragments below so that every constant is self-contained.
"""

from __future__ import annotations

from starforge.lookups import (CITY_NAMES, COUNTRY_NAMES, COUNTRY_NAMES_WITH_MOLDOVA,
                               DEFAULT_PRODUCT_TYPE, FREE_ID_HIGH, FREE_ID_LOW, NO_CAMPAIGN,
                               PRODUCT_TYPES, QUANTITY_SPELLINGS, QUANTITY_UNIT)
from starforge.functions.places import _SPECIAL_LATIN

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+'), "
            f"lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') THEN upper(r[1]) || lower(r[2:]) "
            f"ELSE r END), '')")


def mapped(x: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {x} = {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"(CASE {whens} ELSE {x} END)"


def street(x: str) -> str:
    digits = r"lpad(regexp_replace(t, '^0+([0-9])', '\1'), CAST(greatest(5, length(regexp_replace(t, '^0+([0-9])', '\1'))) AS INTEGER), '0')"
    return (f"array_to_string(list_transform(list_filter(regexp_split_to_array({x}, '\\s+'), "
            f"lambda t: t <> ''), lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN {digits} "
            f"ELSE upper(t[1]) || lower(t[2:]) END), ' ')")


def mojibake(x: str) -> str:
    decoded = (f"try(decode(from_hex(array_to_string(list_transform(string_split({x}, ''), "
               f"lambda ch: printf('%02x', ord(ch))), ''))))")
    return (f"(CASE WHEN regexp_matches({x}, '^[\\x{{00}}-\\x{{ff}}]*$') "
            f"THEN coalesce({decoded}, {x}) ELSE {x} END)")


def strip_paren(x: str) -> str:
    return f"regexp_replace({x}, '\\s*\\(.*\\)', '')"


def fold(x: str) -> str:
    out = f"strip_accents({x})"
    for old, new in _SPECIAL_LATIN.items():
        out = f"replace({out}, {_q(old)}, {_q(new)})"
    return out


def phone(x: str) -> str:
    return f"('+' || regexp_replace(regexp_replace({x}, '[^0-9]', '', 'g'), '^1', ''))"


def pad_id(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, 'MERCHANT[0-9]{{4}}') THEN 'MERCHANT0' || substr({x}, 9) ELSE {x} END)"


def ts(x: str) -> str:
    return f"(CASE WHEN trim({x}) <> '' THEN TRY_CAST({x} AS TIMESTAMP) END)"


def price(x: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL THEN printf('%.2f', round_even({x} * 100, 0) / 100) END)"


def quantity(x: str) -> str:
    return f"regexp_replace({x}, {_q('|'.join(QUANTITY_SPELLINGS))}, {_q(QUANTITY_UNIT)}, 'g')"


def year_week(d: str) -> tuple[str, str]:
    j = f"(isodow(date_trunc('year', {d})) - 1)"
    week = f"CAST(floor((dayofyear({d}) - 1 + {j}) / 7) + CASE WHEN {j} <= 3 THEN 1 ELSE 0 END AS INTEGER)"
    return f"CAST(year({d}) AS INTEGER)", week


def _rekey(feed: str, name: str) -> str:
    """CTEs ``{name}_firsts``, ``{name}_changes`` (idx, old_id, new_id) for one feed."""
    return f"""
{name}_reps AS (
  SELECT idx, user_id, row_number() OVER (ORDER BY idx) AS k
  FROM (SELECT idx, user_id, min(idx) OVER (PARTITION BY user_id) AS first_idx FROM {feed})
  WHERE idx > first_idx),
{name}_used AS (
  SELECT DISTINCT regexp_extract(user_id, '[0-9]+') AS d FROM {feed}),
{name}_pool AS (
  SELECT n, row_number() OVER (ORDER BY n) AS k
  FROM range({FREE_ID_LOW}, {FREE_ID_HIGH + 1}) t(n)
  WHERE CAST(n AS VARCHAR) NOT IN (SELECT d FROM {name}_used WHERE d IS NOT NULL)),
{name}_changes AS (
  SELECT r.idx, r.user_id AS old_id,
         left(r.user_id, greatest(length(r.user_id) - length(CAST(p.n AS VARCHAR)), 0)) || CAST(p.n AS VARCHAR) AS new_id
  FROM {name}_reps r JOIN {name}_pool p USING (k))"""


PRODUCT_CTE = f"""
product_named AS (
  SELECT idx, product_id, {title('product_name')} AS PRODUCT_NAME,
         coalesce(replace({mapped('product_type', PRODUCT_TYPES)}, '_', ' '), {_q(DEFAULT_PRODUCT_TYPE)}) AS PRODUCT_TYPE,
         price
  FROM products),
product_kept AS (
  SELECT * FROM product_named QUALIFY row_number() OVER (PARTITION BY PRODUCT_NAME ORDER BY idx) = 1),
product_rows AS (
  SELECT idx, product_id AS old_product_id,
         CASE WHEN idx > min(idx) OVER (PARTITION BY product_id)
                   AND regexp_full_match(right(product_id, 5), '[0-9]{{5}}')
              THEN left(product_id, greatest(length(product_id) - 5, 0))
                   || lpad(CAST(CAST(right(product_id, 5) AS BIGINT) + 1 AS VARCHAR),
                           CAST(greatest(5, length(CAST(CAST(right(product_id, 5) AS BIGINT) + 1 AS VARCHAR))) AS INTEGER), '0')
              ELSE product_id END AS PRODUCT_ID,
         PRODUCT_NAME, PRODUCT_TYPE, {price('price')} AS PRODUCT_PRICE
  FROM product_kept),
product_dim AS (
  SELECT PRODUCT_ID, PRODUCT_NAME, PRODUCT_TYPE, PRODUCT_PRICE FROM product_rows)"""

LINES_CTE = PRODUCT_CTE + f""",
lines_clean AS (
  SELECT DISTINCT l.order_id AS ORDER_ID, d.PRODUCT_NAME, {quantity('l.quantity')} AS QUANTITY,
         d.PRODUCT_ID, d.PRODUCT_PRICE
  FROM line_feed l JOIN product_dim d ON {title('l.product_name')} = d.PRODUCT_NAME)"""

HEADERS_CTE = f"""
headers_clean AS (
  SELECT order_id AS ORDER_ID, user_id AS USER_ID, estimated_arrival AS ESTIMATED_ARRIVAL,
         {ts('transaction_date')} AS TRANSACTION_DATE
  FROM order_headers)"""

LINKS_CTE = f"""
links_clean AS (
  SELECT {ts('transaction_date')} AS transaction_date, campaign_id, order_id, CAST(availed AS BIGINT) AS availed
  FROM campaign_links)"""

ASSIGN_CTE = f"""
assignments AS (
  SELECT order_id, {pad_id('merchant_id')} AS merchant_id, staff_id
  FROM (SELECT DISTINCT order_id, merchant_id, staff_id FROM order_merchants))"""

FACT_CTE = LINES_CTE + "," + HEADERS_CTE + "," + LINKS_CTE + "," + ASSIGN_CTE + f""",
fact AS (
  SELECT l.ORDER_ID, l.PRODUCT_NAME, l.QUANTITY, l.PRODUCT_ID, l.PRODUCT_PRICE,
         a.merchant_id AS MERCHANT_ID, a.staff_id AS STAFF_ID, h.USER_ID,
         CASE WHEN c.order_id IS NULL THEN {_q(NO_CAMPAIGN[0])} ELSE c.campaign_id END AS CAMPAIGN_ID
  FROM lines_clean l
  JOIN assignments a ON a.order_id = l.ORDER_ID
  JOIN headers_clean h ON h.ORDER_ID = l.ORDER_ID
  LEFT JOIN (SELECT order_id, campaign_id FROM links_clean) c ON c.order_id = l.ORDER_ID)"""

STAFF_CTE = f"""
staff_dim AS (
  SELECT staff_id AS STAFF_ID, name AS STAFF_NAME, job_level AS STAFF_JOB_LEVEL,
         {street('street')} AS STAFF_STREET, state AS STAFF_STATE,
         {mapped('city', CITY_NAMES)} AS STAFF_CITY,
         {mapped(strip_paren(mojibake('country')), COUNTRY_NAMES_WITH_MOLDOVA)} AS STAFF_COUNTRY,
         {phone('contact_number')} AS STAFF_CONTACT_NUMBER,
         {ts('creation_date')} AS STAFF_CREATION_DATE
  FROM staff QUALIFY row_number() OVER (PARTITION BY staff_id ORDER BY idx) = 1)"""

MERCHANT_CTE = f"""
merchant_first AS (
  SELECT * REPLACE ({pad_id('merchant_id')} AS merchant_id) FROM merchants
  QUALIFY row_number() OVER (PARTITION BY {pad_id('merchant_id')} ORDER BY idx) = 1),
merchant_refs AS (
  SELECT DISTINCT {pad_id('merchant_id')} AS merchant_id FROM order_merchants),
merchant_dim AS (
  SELECT merchant_id AS MERCHANT_ID, {ts('creation_date')} AS MERCHANT_CREATION_DATE,
         replace(replace(name, '.com', ''), ', Inc', ' Inc') AS MERCHANT_NAME,
         {street('street')} AS MERCHANT_STREET, state AS MERCHANT_STATE,
         {mapped('city', CITY_NAMES)} AS MERCHANT_CITY,
         {mapped(strip_paren(mojibake('country')), COUNTRY_NAMES)} AS MERCHANT_COUNTRY,
         {phone('contact_number')} AS MERCHANT_CONTACT_NUMBER
  FROM merchant_first WHERE merchant_id IN (SELECT merchant_id FROM merchant_refs))"""

USERS_CTE = (_rekey("user_profiles", "prof") + "," + _rekey("user_cards", "card") + ","
             + _rekey("user_jobs", "job") + f""",
profiles_clean AS (
  SELECT coalesce(c.new_id, p.user_id) AS user_id, {ts('p.creation_date')} AS creation_date, p.name,
         {street('p.street')} AS street, p.state, {mapped('p.city', CITY_NAMES)} AS city,
         {mapped(strip_paren(fold('p.country')), COUNTRY_NAMES_WITH_MOLDOVA)} AS country,
         {ts('p.birthdate')} AS birthdate, p.gender, p.device_address, p.user_type
  FROM user_profiles p LEFT JOIN prof_changes c USING (idx)),
cards_clean AS (
  SELECT coalesce(c.new_id, p.user_id) AS user_id, p.name,
         lpad(CAST(p.credit_card_number AS VARCHAR), CAST(greatest(10, length(CAST(p.credit_card_number AS VARCHAR))) AS INTEGER), '0') AS credit_card_number,
         p.issuing_bank
  FROM user_cards p LEFT JOIN card_changes c USING (idx)),
jobs_clean AS (
  SELECT coalesce(c.new_id, p.user_id) AS user_id, p.name, p.job_title,
         CASE WHEN p.job_level IS NULL AND p.job_title = 'Student' THEN 'Student' ELSE p.job_level END AS job_level
  FROM user_jobs p LEFT JOIN job_changes c USING (idx)),
user_dim AS (
  SELECT p.user_id AS USER_ID, p.creation_date AS USER_CREATION_DATE, p.name AS USER_NAME,
         p.street AS USER_STREET, p.state AS USER_STATE, p.city AS USER_CITY, p.country AS USER_COUNTRY,
         p.birthdate AS USER_BIRTHDATE, p.gender AS USER_GENDER, p.device_address AS USER_DEVICE_ADDRESS,
         p.user_type AS USER_TYPE, c.credit_card_number AS USER_CREDIT_CARD_NUMBER,
         c.issuing_bank AS USER_ISSUING_BANK, j.job_title AS USER_JOB_TITLE, j.job_level AS USER_JOB_LEVEL
  FROM profiles_clean p
  JOIN cards_clean c ON c.user_id = p.user_id AND c.name = p.name
  JOIN jobs_clean j ON j.user_id = p.user_id AND j.name = p.name)""")

ORDER_DIM_CTE = FACT_CTE + f""",
h AS (
  SELECT coalesce(hh.ORDER_ID, d.order_id) AS ORDER_ID, hh.ESTIMATED_ARRIVAL, hh.TRANSACTION_DATE,
         CAST(coalesce(d.delay_in_days, 0) AS BIGINT) AS ORDER_DELAYS_IN_DAYS
  FROM headers_clean hh FULL JOIN order_delays d ON hh.ORDER_ID = d.order_id),
f AS (
  SELECT DISTINCT l.ORDER_ID,
         CASE coalesce(k.availed, 0) WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS ORDER_AVAILED
  FROM lines_clean l LEFT JOIN links_clean k ON k.order_id = l.ORDER_ID),
order_dim AS (
  SELECT DISTINCT f.ORDER_ID, f.ORDER_AVAILED, h.ESTIMATED_ARRIVAL AS ORDER_ESTIMATED_ARRIVAL,
         h.TRANSACTION_DATE AS ORDER_TRANSACTION_DATE, h.ORDER_DELAYS_IN_DAYS
  FROM f JOIN h ON h.ORDER_ID = f.ORDER_ID)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


CAMPAIGN_DIMENSION_SQL = f"""
SELECT campaign_id AS CAMPAIGN_ID, campaign_name AS CAMPAIGN_NAME,
       campaign_description AS CAMPAIGN_DESCRIPTION,
       replace(replace(replace(discount, 'pct', '%'), '%%', '%'), 'percent', '%') AS CAMPAIGN_DISCOUNT
FROM campaigns
UNION ALL
SELECT {", ".join(_q(v) for v in NO_CAMPAIGN)}
"""

PRODUCT_DIMENSION_SQL = _with(PRODUCT_CTE, "SELECT * FROM product_dim")
PRODUCT_ID_BUMPS_SQL = _with(PRODUCT_CTE, """
SELECT idx, old_product_id, PRODUCT_ID AS new_product_id, PRODUCT_NAME
FROM product_rows WHERE PRODUCT_ID <> old_product_id""")
STAFF_DIMENSION_SQL = _with(STAFF_CTE, "SELECT * FROM staff_dim")
MERCHANT_DIMENSION_SQL = _with(MERCHANT_CTE, "SELECT * FROM merchant_dim")
MERCHANTS_WITHOUT_ORDERS_SQL = _with(MERCHANT_CTE, """
SELECT merchant_id, name FROM merchant_first
WHERE merchant_id NOT IN (SELECT merchant_id FROM merchant_refs)""")
USER_PROFILES_CLEAN_SQL = _with(USERS_CTE, "SELECT * FROM profiles_clean")
USER_CARDS_CLEAN_SQL = _with(USERS_CTE, "SELECT * FROM cards_clean")
USER_JOBS_CLEAN_SQL = _with(USERS_CTE, "SELECT * FROM jobs_clean")
USER_DIMENSION_SQL = _with(USERS_CTE, "SELECT * FROM user_dim")
USER_REKEY_MAP_SQL = _with(USERS_CTE, """
SELECT 'user_profiles' AS feed, c.idx, c.old_id AS old_user_id, c.new_id AS new_user_id, f.name
FROM prof_changes c JOIN user_profiles f USING (idx)
UNION ALL
SELECT 'user_cards', c.idx, c.old_id, c.new_id, f.name FROM card_changes c JOIN user_cards f USING (idx)
UNION ALL
SELECT 'user_jobs', c.idx, c.old_id, c.new_id, f.name FROM job_changes c JOIN user_jobs f USING (idx)""")
UNUSED_USER_NUMBERS_SQL = _with(_rekey("user_profiles", "prof"), "SELECT n AS number FROM prof_pool")
USER_JOIN_LOSSES_SQL = _with(USERS_CTE, """
SELECT p.user_id, p.name,
       NOT EXISTS (SELECT 1 FROM cards_clean c WHERE c.user_id = p.user_id AND c.name = p.name) AS missing_card,
       NOT EXISTS (SELECT 1 FROM jobs_clean j WHERE j.user_id = p.user_id AND j.name = p.name) AS missing_job
FROM profiles_clean p
WHERE NOT EXISTS (SELECT 1 FROM cards_clean c WHERE c.user_id = p.user_id AND c.name = p.name)
   OR NOT EXISTS (SELECT 1 FROM jobs_clean j WHERE j.user_id = p.user_id AND j.name = p.name)""")

ORDER_LINES_CLEAN_SQL = _with(LINES_CTE, "SELECT * FROM lines_clean")
UNMATCHED_ORDER_LINES_SQL = _with(PRODUCT_CTE, f"""
SELECT order_id, product_name, product_id, price, quantity FROM line_feed
WHERE {title('product_name')} NOT IN (SELECT PRODUCT_NAME FROM product_dim) OR product_name IS NULL""")
ORDER_HEADERS_CLEAN_SQL = _with(HEADERS_CTE, "SELECT * FROM headers_clean")
ORDER_CAMPAIGN_LINKS_SQL = _with(LINKS_CTE, "SELECT * FROM links_clean")
ORDER_DELAYS_CLEAN_SQL = "SELECT order_id, CAST(delay_in_days AS BIGINT) AS delay_in_days FROM order_delays"
ORDER_ASSIGNMENTS_SQL = _with(ASSIGN_CTE, "SELECT * FROM assignments")
TRANSACTION_FACT_SQL = _with(FACT_CTE, "SELECT * FROM fact")
ORDER_DIMENSION_SQL = _with(ORDER_DIM_CTE, "SELECT * FROM order_dim")
SALES_WIDE_TABLE_SQL = _with(FACT_CTE + "," + MERCHANT_CTE + "," + STAFF_CTE, """
SELECT f.*, p.PRODUCT_TYPE, m.MERCHANT_NAME, m.MERCHANT_COUNTRY, s.STAFF_NAME
FROM fact f
LEFT JOIN product_dim p ON p.PRODUCT_NAME = f.PRODUCT_NAME
LEFT JOIN merchant_dim m ON m.MERCHANT_ID = f.MERCHANT_ID
LEFT JOIN staff_dim s ON s.STAFF_ID = f.STAFF_ID""")

_YEAR, _WEEK = year_week("o.order_date")
DATED_FACT_CTE = FACT_CTE + f""",
order_dates AS (
  SELECT ORDER_ID, min(TRANSACTION_DATE) AS order_date FROM headers_clean
  WHERE TRANSACTION_DATE IS NOT NULL GROUP BY ORDER_ID),
dated AS (
  SELECT f.*, {_YEAR} AS year, {_WEEK} AS week, TRY_CAST(f.PRODUCT_PRICE AS DECIMAL(18,2)) AS price
  FROM fact f JOIN order_dates o ON o.ORDER_ID = f.ORDER_ID)"""

WEEKLY_PRODUCT_TYPE_TOTALS_SQL = _with(DATED_FACT_CTE, """
SELECT d.year, d.week, p.PRODUCT_TYPE AS product_type, CAST(sum(d.price) AS DECIMAL(18,2)) AS total_price
FROM dated d LEFT JOIN product_dim p ON p.PRODUCT_NAME = d.PRODUCT_NAME
GROUP BY 1, 2, 3 ORDER BY 1, 2""")

WEEKLY_MERCHANT_TOTALS_SQL = _with(DATED_FACT_CTE, """
SELECT year, week, MERCHANT_ID, CAST(sum(price) AS DECIMAL(18,2)) AS total_price, count(*) AS fact_rows
FROM dated GROUP BY 1, 2, 3""")

_DY, _DW = year_week("day")
ORDER_YEAR_WEEK_SQL = f"""
SELECT day, {_DY} AS year, {_DW} AS week FROM (
  SELECT DISTINCT CAST({ts('transaction_date')} AS DATE) AS day FROM order_headers) WHERE day IS NOT NULL
"""

DAILY_ORDER_VOLUME_SQL = f"""
SELECT day, count(*) AS header_rows, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users
FROM (SELECT *, CAST({ts('transaction_date')} AS DATE) AS day FROM order_headers)
WHERE day IS NOT NULL GROUP BY day
"""

MERCHANT_ORDER_COUNTS_SQL = _with(FACT_CTE, """
SELECT MERCHANT_ID, count(DISTINCT ORDER_ID) AS orders, count(*) AS fact_rows,
       CAST(sum(TRY_CAST(PRODUCT_PRICE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM fact GROUP BY MERCHANT_ID""")

CAMPAIGN_UPTAKE_SQL = """
SELECT campaign_id, count(DISTINCT order_id) AS linked_orders,
       count(DISTINCT CASE WHEN availed = 1 THEN order_id END) AS availed_orders,
       count(DISTINCT CASE WHEN availed = 1 THEN order_id END) / count(DISTINCT order_id) AS uptake,
       campaign_id IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL) AS known
FROM campaign_links GROUP BY campaign_id
"""

DELAY_BY_MERCHANT_SQL = _with(ASSIGN_CTE, """
SELECT p.merchant_id, count(*) AS delay_rows, avg(d.delay_in_days) AS avg_delay, max(d.delay_in_days) AS max_delay
FROM (SELECT DISTINCT order_id, merchant_id FROM assignments) p
JOIN order_delays d ON d.order_id = p.order_id AND d.delay_in_days IS NOT NULL
GROUP BY p.merchant_id""")

STAFF_WORKLOAD_SQL = _with(ASSIGN_CTE, """
SELECT staff_id, count(DISTINCT order_id) AS orders, count(DISTINCT merchant_id) AS merchants
FROM assignments GROUP BY staff_id""")

ORDERS_BY_USER_COUNTRY_SQL = _with(USERS_CTE, """
SELECT u.USER_COUNTRY, count(DISTINCT h.order_id) AS orders, count(DISTINCT u.USER_ID) AS users
FROM order_headers h JOIN user_dim u ON u.USER_ID = h.user_id GROUP BY u.USER_COUNTRY""")

TOP_PRODUCTS_BY_ORDERS_SQL = _with(LINES_CTE, """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, PRODUCT_NAME ASC) AS INTEGER) AS rank,
       PRODUCT_NAME, orders
FROM (SELECT PRODUCT_NAME, count(DISTINCT ORDER_ID) AS orders FROM lines_clean GROUP BY PRODUCT_NAME)
ORDER BY rank LIMIT 10""")

USER_ORDER_SUMMARY_SQL = _with(USERS_CTE, f"""
SELECT h.user_id AS USER_ID, count(DISTINCT h.order_id) AS orders,
       min({ts('h.transaction_date')}) AS first_order, max({ts('h.transaction_date')}) AS last_order
FROM order_headers h WHERE h.user_id IN (SELECT USER_ID FROM user_dim)
GROUP BY h.user_id""")

KEY_UNIQUENESS_REPORT_SQL = _with(USERS_CTE + "," + PRODUCT_CTE + "," + STAFF_CTE + "," + MERCHANT_CTE, """
SELECT 'user_profiles_clean.user_id' AS check_name, count(*) AS row_count, count(DISTINCT [user_id]) AS distinct_count FROM profiles_clean
UNION ALL SELECT 'user_cards_clean.user_id', count(*), count(DISTINCT [user_id]) FROM cards_clean
UNION ALL SELECT 'user_jobs_clean.user_id', count(*), count(DISTINCT [user_id]) FROM jobs_clean
UNION ALL SELECT 'product_dimension.PRODUCT_ID', count(*), count(DISTINCT [PRODUCT_ID]) FROM product_dim
UNION ALL SELECT 'staff_dimension.STAFF_ID', count(*), count(DISTINCT [STAFF_ID]) FROM staff_dim
UNION ALL SELECT 'merchant_dimension.MERCHANT_ID', count(*), count(DISTINCT [MERCHANT_ID]) FROM merchant_dim""")
KEY_UNIQUENESS_REPORT_SQL = (
    "SELECT check_name, row_count, distinct_count, row_count = distinct_count AS is_unique FROM ("
    + KEY_UNIQUENESS_REPORT_SQL + ")")

FEED_DEDUP_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["campaigns", "products", "merchants", "staff", "user_profiles", "user_cards",
              "user_jobs", "order_headers", "order_delays", "campaign_links", "order_merchants",
              "line_feed"])

DISTINCT_RAW_COUNTRIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, country, count(*) AS row_count FROM {t} WHERE country IS NOT NULL GROUP BY country"
    for t in ["staff", "merchants", "user_profiles"])

COUNTRY_MAPPING_REVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, country AS raw_country, {rule} AS standardized_country, count(*) AS row_count "
    f"FROM {t} WHERE country IS NOT NULL GROUP BY country"
    for t, rule in [("staff", mapped(strip_paren(mojibake("country")), COUNTRY_NAMES_WITH_MOLDOVA)),
                    ("merchants", mapped(strip_paren(mojibake("country")), COUNTRY_NAMES)),
                    ("user_profiles", mapped(strip_paren(fold("country")), COUNTRY_NAMES_WITH_MOLDOVA))])

QUANTITY_UNIT_SPELLINGS_SQL = f"""
SELECT unit, count(*) AS row_count, {quantity('unit')} AS normalized_unit
FROM (SELECT regexp_replace(quantity, '^[0-9]+', '') AS unit FROM line_feed WHERE quantity IS NOT NULL)
GROUP BY unit
"""

ORDERS_LINKED_BOTH_WAYS_SQL = """
SELECT order_id, count(*) AS link_rows, count(DISTINCT campaign_id) AS campaign_count
FROM campaign_links GROUP BY order_id
HAVING bool_or(availed = 1) AND bool_or(availed = 0)
"""

HEADERLESS_DELAYED_ORDERS_SQL = """
SELECT l.order_id, l.line_rows, d.delay_rows
FROM (SELECT order_id, count(*) AS line_rows FROM line_feed GROUP BY order_id) l
JOIN (SELECT order_id, count(*) AS delay_rows FROM order_delays GROUP BY order_id) d USING (order_id)
WHERE l.order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
"""

FACT_MULTIPLICATION_AUDIT_SQL = _with(FACT_CTE, """
SELECT f.ORDER_ID, coalesce(l.line_rows, 0) AS line_rows, f.fact_rows
FROM (SELECT ORDER_ID, count(*) AS fact_rows FROM fact GROUP BY ORDER_ID) f
LEFT JOIN (SELECT ORDER_ID, count(*) AS line_rows FROM lines_clean GROUP BY ORDER_ID) l USING (ORDER_ID)
WHERE f.fact_rows > coalesce(l.line_rows, 0)""")

MERCHANT_ORDER_RECONCILE_SQL = """
SELECT (SELECT count(*) FROM order_merchants) AS rows_before,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, merchant_id, staff_id FROM order_merchants)) AS rows_after,
       (SELECT count(DISTINCT order_id) FROM order_merchants) AS distinct_orders
"""

CAMPAIGN_CTE = f"""
campaign_dim AS ({CAMPAIGN_DIMENSION_SQL})"""

FACT_ORPHAN_KEYS_SQL = _with(FACT_CTE + "," + USERS_CTE + "," + STAFF_CTE + "," + MERCHANT_CTE + "," + CAMPAIGN_CTE,
                             " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column,
       CAST(count(*) FILTER (WHERE f.{key} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {col} FROM {dim} WHERE {col} IS NOT NULL)) AS BIGINT) AS orphan_values
FROM fact f"""
    for key, dim, col in [("PRODUCT_ID", "product_dim", "PRODUCT_ID"),
                          ("MERCHANT_ID", "merchant_dim", "MERCHANT_ID"),
                          ("STAFF_ID", "staff_dim", "STAFF_ID"),
                          ("USER_ID", "user_dim", "USER_ID"),
                          ("CAMPAIGN_ID", "campaign_dim", "CAMPAIGN_ID")]))

LATE_HEADER_ROWS_SQL = f"""
SELECT order_id, td AS transaction_date, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(td)) / 3600000000) AS BIGINT) AS late_hours
FROM (SELECT order_id, loaded_at, {ts('transaction_date')} AS td FROM order_headers)
WHERE epoch_us(loaded_at) - epoch_us(td) > 24 * 3600000000
"""

_TS_OK = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
_RULES_SQL = [
    ("campaigns", "campaign_id", "format", "regexp_full_match(campaign_id, 'CAMPAIGN[0-9]{5}')"),
    ("products", "product_id", "format", "regexp_full_match(product_id, 'PRODUCT[0-9]{5,}')"),
    ("merchants", "merchant_id", "format", "regexp_full_match(merchant_id, 'MERCHANT[0-9]{4,5}')"),
    ("staff", "staff_id", "format", "regexp_full_match(staff_id, 'STAFF[0-9]{5}')"),
    ("user_profiles", "user_id", "format", "regexp_full_match(user_id, 'USER[0-9]+')"),
    ("order_headers", "order_id", "format",
     "regexp_full_match(order_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')"),
    ("order_headers", "transaction_date", "format", _TS_OK.format(c="transaction_date")),
    ("campaign_links", "transaction_date", "format", _TS_OK.format(c="transaction_date")),
    ("user_profiles", "birthdate", "format",
     "(regexp_full_match(birthdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(birthdate, '%Y-%m-%d') IS NOT NULL)"),
    ("campaign_links", "availed", "flag", "availed IN (0, 1)"),
    ("order_delays", "delay_in_days", "non_negative", "delay_in_days >= 0"),
]
VALIDATE_FEED_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({ok})) AS BIGINT) AS bad_rows FROM {t}"
    for t, c, r, ok in _RULES_SQL)

WAREHOUSE_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [("campaign_dimension", CAMPAIGN_DIMENSION_SQL),
                      ("product_dimension", PRODUCT_DIMENSION_SQL),
                      ("staff_dimension", STAFF_DIMENSION_SQL),
                      ("merchant_dimension", MERCHANT_DIMENSION_SQL),
                      ("user_dimension", USER_DIMENSION_SQL),
                      ("order_dimension", ORDER_DIMENSION_SQL),
                      ("transaction_fact", TRANSACTION_FACT_SQL)])


def _catalog_rows() -> str:
    from starforge.schemas import TABLES
    rows = []
    for table, schema in TABLES.items():
        for position, field in enumerate(schema.fields, start=1):
            rows.append(f"('{table}', '{field.name}', '{field.dataType.simpleString()}', {position})")
    return ", ".join(rows)


PUBLISH_CATALOG_TABLES_SQL = (
    "SELECT table_name, column_name, data_type, CAST(position AS BIGINT) AS position FROM (VALUES "
    + _catalog_rows() + ") t(table_name, column_name, data_type, position)")

HOURLY_LOAD_COUNTS_SQL = f"""
SELECT loaded_at, count(*) AS "rows", count(DISTINCT order_id) AS orders,
       CAST(sum(CASE WHEN epoch_us(loaded_at) - epoch_us(ts) > 24 * 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
FROM (SELECT *, {ts('transaction_date')} AS ts FROM order_headers)
GROUP BY loaded_at
"""

WEEKLY_ORDERS_WITH_WATERMARK_SQL = f"""
WITH h AS (SELECT *, {ts('transaction_date')} AS ts FROM order_headers),
marks AS (
  SELECT loaded_at,
         max(hour_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 7 DAY AS wm
  FROM (SELECT loaded_at, max(ts) AS hour_max FROM h GROUP BY loaded_at)),
kept AS (
  SELECT h.order_id, date_trunc('week', h.ts) AS week_start
  FROM h JOIN marks USING (loaded_at)
  WHERE h.ts IS NOT NULL AND (marks.wm IS NULL OR date_trunc('week', h.ts) + INTERVAL 7 DAY > marks.wm))
SELECT week_start, count(*) AS "rows", count(DISTINCT order_id) AS orders FROM kept GROUP BY week_start
"""

APPROX_HEAVY_PRODUCTS_SQL = f"""
SELECT product_name, est_rows, est_rows / (SELECT count(*) FROM line_feed) AS share
FROM (SELECT {title('product_name')} AS product_name, count(*) AS est_rows FROM line_feed GROUP BY 1)
WHERE est_rows >= 0.01 * (SELECT count(*) FROM line_feed)
"""

CAMPAIGN_SALES_BY_MONTH_SQL = _with(DATED_FACT_CTE, """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, f.CAMPAIGN_ID,
       count(DISTINCT f.ORDER_ID) AS orders, count(*) AS fact_rows,
       CAST(sum(TRY_CAST(f.PRODUCT_PRICE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM fact f JOIN order_dates o ON o.ORDER_ID = f.ORDER_ID
GROUP BY 1, 2""")

SALES_BY_MERCHANT_COUNTRY_SQL = _with(FACT_CTE + "," + MERCHANT_CTE, """
SELECT m.MERCHANT_COUNTRY, count(DISTINCT f.ORDER_ID) AS orders, count(*) AS fact_rows,
       count(DISTINCT f.MERCHANT_ID) + max(CASE WHEN f.MERCHANT_ID IS NULL THEN 1 ELSE 0 END) AS merchants,
       CAST(sum(TRY_CAST(f.PRODUCT_PRICE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM fact f LEFT JOIN merchant_dim m ON m.MERCHANT_ID = f.MERCHANT_ID
GROUP BY m.MERCHANT_COUNTRY""")

MONTHLY_REPEAT_BUYERS_SQL = f"""
SELECT month, count(*) AS buyers, CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) / count(*) AS repeat_share
FROM (SELECT CAST(date_trunc('month', {ts('transaction_date')}) AS DATE) AS month, user_id,
             count(DISTINCT order_id) AS n
      FROM order_headers
      WHERE user_id IS NOT NULL AND {ts('transaction_date')} IS NOT NULL
      GROUP BY 1, 2)
GROUP BY month
"""

USER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {ts('transaction_date')}) AS DATE) AS month
                FROM order_headers WHERE user_id IS NOT NULL AND {ts('transaction_date')} IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_users FROM firsts GROUP BY 1),
grid AS (SELECT cohort_month, cohort_users, unnest(range(0, CAST(date_diff('month', cohort_month,
                (SELECT max(month) FROM active)) AS BIGINT) + 1)) AS months_later FROM cohorts),
counts AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_later, count(*) AS n
           FROM active JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(months_later AS INT) AS months_later, cohort_users, coalesce(n, 0) AS active_users,
       coalesce(n, 0) / cohort_users AS share
FROM grid LEFT JOIN counts USING (cohort_month, months_later)
"""

ORDERS_IN_TRANSIT_SQL = f"""
WITH dated AS (SELECT order_id, CAST({ts('transaction_date')} AS DATE) AS day,
                      TRY_CAST(regexp_extract(estimated_arrival, '^([0-9]+) *days?', 1) AS INT) AS days FROM order_headers),
late AS (SELECT order_id, max(delay_in_days) AS late FROM order_delays GROUP BY 1),
orders_ AS (SELECT order_id, min(day) AS placed, max(day + days) AS due FROM dated
            WHERE day IS NOT NULL AND days IS NOT NULL GROUP BY 1),
spans AS (SELECT placed, due + CAST(coalesce(late, 0) AS INT) AS arrived FROM orders_ LEFT JOIN late USING (order_id)),
calendar AS (SELECT CAST(unnest(generate_series(CAST(min(least(placed, arrived)) AS TIMESTAMP),
             CAST(max(greatest(placed, arrived)) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT day, count(*) FILTER (placed = day) AS placed, count(*) FILTER (arrived = day) AS arrived,
       count(*) FILTER (placed <= day AND arrived > day) AS in_transit
FROM calendar LEFT JOIN spans ON placed <= day AND arrived >= day OR arrived = day OR placed = day
GROUP BY day
"""

ORDER_REVENUE_SQL = _with(LINES_CTE + "," + LINKS_CTE + f""",
campaign_dim AS ({CAMPAIGN_DIMENSION_SQL}),
priced AS (
  SELECT ORDER_ID, TRY_CAST(regexp_extract(QUANTITY, '^[0-9]+') AS BIGINT) AS units,
         TRY_CAST(PRODUCT_PRICE AS DECIMAL(18,2)) AS price FROM lines_clean),
sums AS (
  SELECT ORDER_ID, count(*) AS lines, count(*) FILTER (units IS NULL OR price IS NULL) AS open_lines,
         CAST(coalesce(sum(units) FILTER (price IS NOT NULL), 0) AS BIGINT) AS units,
         CAST(coalesce(sum(CAST(units AS INTEGER) * price), 0) AS DECIMAL(18,2)) AS gross
  FROM priced GROUP BY ORDER_ID),
availed AS (
  SELECT k.order_id, max(TRY_CAST(regexp_extract(c.CAMPAIGN_DISCOUNT, '[0-9]+([.][0-9]+)?') AS DECIMAL(18,2))) AS percent
  FROM links_clean k JOIN campaign_dim c ON c.CAMPAIGN_ID = k.campaign_id WHERE k.availed = 1 GROUP BY 1)""", """
SELECT sums.ORDER_ID, lines, open_lines, units, gross, coalesce(percent, 0) AS discount_percent,
       CAST(round(CAST(gross AS DECIMAL(15,2)) * CAST(100 - coalesce(percent, 0) AS DECIMAL(15,2))
                  * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS net
FROM sums LEFT JOIN availed a ON a.order_id = sums.ORDER_ID""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with(LINES_CTE + """,
held AS (SELECT DISTINCT ORDER_ID, PRODUCT_NAME FROM lines_clean),
single AS (SELECT PRODUCT_NAME, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.PRODUCT_NAME AS product_a, b.PRODUCT_NAME AS product_b, count(*) AS orders
  FROM held a JOIN held b ON a.ORDER_ID = b.ORDER_ID AND a.PRODUCT_NAME < b.PRODUCT_NAME GROUP BY 1, 2)""", """
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders * (SELECT count(DISTINCT ORDER_ID) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.PRODUCT_NAME = product_a JOIN single b ON b.PRODUCT_NAME = product_b""")

USER_TYPE_PRODUCT_MIX_SQL = _with(FACT_CTE + "," + USERS_CTE, """
SELECT u.USER_TYPE, p.PRODUCT_TYPE, count(*) AS fact_rows, count(DISTINCT f.USER_ID) AS buyers,
       CAST(sum(TRY_CAST(f.PRODUCT_PRICE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM fact f
LEFT JOIN (SELECT USER_ID, min(USER_TYPE) AS USER_TYPE FROM user_dim GROUP BY USER_ID) u ON u.USER_ID = f.USER_ID
LEFT JOIN product_dim p ON p.PRODUCT_NAME = f.PRODUCT_NAME
GROUP BY 1, 2""")

BASKET_SIZE_DISTRIBUTION_SQL = _with(LINES_CTE, """
SELECT lines, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT ORDER_ID, count(*) AS lines FROM lines_clean GROUP BY ORDER_ID)
GROUP BY lines""")
