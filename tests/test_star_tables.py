"""The warehouse tables against rows written out by hand, from small feeds made up for this test."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from starforge.plans import jobs
from starforge.schemas import FEEDS

DAY = dt.datetime(2023, 5, 1, 10, 30)
COUNTRIES = {  # as delivered: staff and users, merchants
    "Tanzania, United Republic of": ("United Republic of Tanzania",) * 2, "Taiwan, Province of China": ("Taiwan",) * 2,
    "Palestine, State of": ("State of Palestine",) * 2, "Korea, Republic of": ("Korea",) * 2,
    "Congo, Democratic Republic of the": ("Congo",) * 2,
    "Moldova, Republic of": ("Republic of Moldova", "Moldova, Republic of"),
    "CuraÃ§ao": ("Curaçao",) * 2, "Cocos (Keeling) Islands": ("Cocos Islands",) * 2, None: (None,) * 2}
PLACE = ("007 main  ST", "Ohio", "Louisville/Jefferson")
CLEAN_PLACE = ("00007 Main St", "Ohio", "Louisville")

FEED_ROWS = {
    "campaigns": [(0, "CAMPAIGN00001", "Spring", 'a ""b""', "10pct"), (1, "CAMPAIGN00002", "May", None, "5%%"),
                  (2, "CAMPAIGN00003", "June", "c", "10 percent"), (3, "CAMPAIGN00004", "July", "d", "10PCT"),
                  (4, "CAMPAIGN00004", "July", "d", None)],
    "products": [(0, "PRODUCT00007", "tea cup", "cosmetic", 1.015), (1, "PRODUCT00007", "POT", "technology", 2.5),
                 (2, "PRODUCT00007", "men's t-shirt 3d", "toolss", None), (3, "PRODUCT00001", "Tea CUP", "food", 9.0),
                 (4, "PRODUCT99999", "a", "school supplies", 3.0), (5, "PRODUCT99999", "b", "stationary", 1234.5),
                 (6, "PRODUCT00020", "c", "pet_food", 0.0), (7, "PRODUCT00021", "d", None, 1.0)],
    "staff": [(i, f"STAFF{i:05}", "Ann", "Lead", *PLACE, country, "1-555-010-2000", "2020-01-02 03:04:05")
              for i, country in enumerate(COUNTRIES)] + [(99, "STAFF00000", "Later", None, *PLACE, None, None, None)],
    "merchants": [(i, f"MERCHANT{i:04}", "2020-01-02T03:04:05", "Acme.com, Inc.", *PLACE, country, "(555) 010-2000")
                  for i, country in enumerate(COUNTRIES)]
    + [(98, "MERCHANT00000", None, "Later", *PLACE, None, None), (99, "MERCHANT00700", None, "Unused", *PLACE, None, None)],
    "user_profiles": [(0, "USER10000", "2021-01-02T03:04:05", "Ann", *PLACE, "Curaçao", "1990-02-03", "F", "10.0.0.1", "basic"),
                      (1, "USER10000", None, "Bo", *PLACE, "Korea, Republic of", None, None, None, "basic"),
                      (2, "USER10001", None, "Cy", *PLACE, None, None, None, None, None)],
    "user_cards": [(0, "USER10000", "Ann", 12345, "Bank"), (1, "USER10000", "Bo", None, "Bank"), (2, "USER10001", "Cy ", 1, "Bank")],
    "user_jobs": [(0, "USER10000", "Ann", "Student", None), (1, "USER10000", "Bo", "Nurse", None), (2, "USER10001", "Cy", "Cook", "Head")],
    "order_headers": [("o1", "USER10000", "7days", "2023-05-01 10:30:00", DAY), ("o1", "USER10000", "7days", "2023-05-01 10:30:00", DAY),
                      ("o2", "USER9", "3 days", "2023-05-01 10:30:00", DAY), ("o5", None, None, None, DAY)],
    "order_delays": [("o1", 2), ("o3", None), ("o9", 4)],
    "campaign_links": [("2023-05-01 10:30:00", "CAMPAIGN00001", "o1", 1), ("2023-05-01 10:30:00", "CAMPAIGN00099", "o1", 0),
                       ("2023-05-01 10:30:00", "CAMPAIGN00002", "o3", None)],
    "order_merchants": [("o1", "MERCHANT0001", "STAFF00001"), ("o1", "MERCHANT00001", "STAFF00001"), ("o1", "MERCHANT0001", "STAFF00001"),
                        ("o2", "MERCHANT00002", None)] + [("o8", f"MERCHANT{i:05}", None) for i in range(len(COUNTRIES))],
    "line_feed": [("o1", "TEA cup", "x", 9.0, "2pcs"), ("o1", "tea cup", None, None, "2PCs"), ("o1", "pot", None, None, "6 pieces"),
                  ("o2", "Pot", None, None, "3px"), ("o3", "pot", None, None, "1PC"), ("o4", "tea  cup", None, None, "1pcs"),
                  ("o5", "pot", None, None, None), ("o5", "pot", None, None, "6pc"), ("o5", "pot", None, None, "1piece")],
}

POT, CUP = ("PRODUCT00008", "2.50"), ("PRODUCT00007", "1.01")
OPENED = dt.datetime(2020, 1, 2, 3, 4, 5)
EXPECTED = {
    "campaign_dimension": [("CAMPAIGN00001", "Spring", 'a ""b""', "10%"), ("CAMPAIGN00002", "May", None, "5%"),
                           ("CAMPAIGN00003", "June", "c", "10 %"), ("CAMPAIGN00004", "July", "d", "10PCT"),
                           ("CAMPAIGN00004", "July", "d", None), ("CAMPAIGN00000", "No Campaign", "No Campaign", "0%")],
    "product_dimension": [("PRODUCT00007", "Tea Cup", "cosmetics", "1.01"), ("PRODUCT00008", "Pot", "electronics and technology", "2.50"),
                          ("PRODUCT00008", "Men'S T-Shirt 3D", "tools", None),
                          ("PRODUCT99999", "A", "stationary and school supplies", "3.00"),
                          ("PRODUCT100000", "B", "stationary and school supplies", "1234.50"),
                          ("PRODUCT00020", "C", "pet food", "0.00"), ("PRODUCT00021", "D", "others", "1.00")],
    "staff_dimension": [(f"STAFF{i:05}", "Ann", "Lead", *CLEAN_PLACE, clean, "+5550102000", OPENED)
                        for i, (clean, _) in enumerate(COUNTRIES.values())],
    "merchant_dimension": [(f"MERCHANT{i:05}", OPENED, "Acme Inc.", *CLEAN_PLACE, clean, "+5550102000")
                           for i, (_, clean) in enumerate(COUNTRIES.values())],
    "user_profiles_clean": [
        ("USER10000", dt.datetime(2021, 1, 2, 3, 4, 5), "Ann", *CLEAN_PLACE, "Curacao", dt.datetime(1990, 2, 3), "F", "10.0.0.1", "basic"),
        ("USER10002", None, "Bo", *CLEAN_PLACE, "Korea", None, None, None, "basic"),
        ("USER10001", None, "Cy", *CLEAN_PLACE, None, None, None, None, None)],
    "user_cards_clean": [("USER10000", "Ann", "0000012345", "Bank"), ("USER10002", "Bo", None, "Bank"), ("USER10001", "Cy ", "0000000001", "Bank")],
    "user_jobs_clean": [("USER10000", "Ann", "Student", "Student"), ("USER10002", "Bo", "Nurse", None), ("USER10001", "Cy", "Cook", "Head")],
    "user_dimension": [  # the third user's card carries another spelling of the name
        ("USER10000", dt.datetime(2021, 1, 2, 3, 4, 5), "Ann", *CLEAN_PLACE, "Curacao", dt.datetime(1990, 2, 3), "F", "10.0.0.1", "basic",
         "0000012345", "Bank", "Student", "Student"),
        ("USER10002", None, "Bo", *CLEAN_PLACE, "Korea", None, None, None, "basic", None, "Bank", "Nurse", None)],
    "order_lines_clean": [("o1", "Tea Cup", "2Pieces", *CUP), ("o1", "Pot", "6 Pieces", *POT), ("o2", "Pot", "3Pieces", *POT),
                          ("o3", "Pot", "1Pieces", *POT), ("o5", "Pot", None, *POT), ("o5", "Pot", "6pc", *POT), ("o5", "Pot", "1Pieces", *POT)],
    "order_headers_clean": [("o1", "USER10000", "7days", DAY)] * 2 + [("o2", "USER9", "3 days", DAY), ("o5", None, None, None)],
    "order_campaign_links": [(DAY, "CAMPAIGN00001", "o1", 1), (DAY, "CAMPAIGN00099", "o1", 0), (DAY, "CAMPAIGN00002", "o3", None)],
    "order_dimension": [("o1", "Yes", "7days", DAY, 2), ("o1", "No", "7days", DAY, 2), ("o2", "No", "3 days", DAY, 0),
                        ("o3", "No", None, None, 0), ("o5", "No", None, None, 0)],
    "order_assignments": [("o1", "MERCHANT00001", "STAFF00001")] * 2 + [("o2", "MERCHANT00002", None)]
    + [("o8", f"MERCHANT{i:05}", None) for i in range(len(COUNTRIES))],
    # two headers, two assignments and two links of the first order multiply each of its lines
    "transaction_fact": [("o1", *line, "MERCHANT00001", "STAFF00001", "USER10000", campaign)
                         for line in (("Tea Cup", "2Pieces", *CUP), ("Pot", "6 Pieces", *POT))
                         for campaign in ("CAMPAIGN00001", "CAMPAIGN00099")] * 4
    + [("o2", "Pot", "3Pieces", *POT, "MERCHANT00002", None, "USER9", "CAMPAIGN00000")],
}


@pytest.fixture(scope="module")
def feeds(spark):
    folder = tempfile.mkdtemp(prefix="starforge-feeds-")
    for name, schema in FEEDS.items():
        spark.createDataFrame(FEED_ROWS[name], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_rows_written_by_hand(spark, feeds, name):
    assert Counter(map(tuple, getattr(jobs, name)(spark, feeds).collect())) == Counter(EXPECTED[name])
