"""Builders of the cleaned user feeds and the user dimension.

Each user feed is re-keyed on its own: repeated ids get unused numbers in export
order, so feeds that are row-aligned agree on the new ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge import functions as X
from starforge.lookups import FREE_ID_HIGH, FREE_ID_LOW
from starforge.operators import (impute_where, join_composite, reassign_duplicate_ids,
                                 rekey_assignments, unused_ids)


def user_profiles_clean(profiles: DataFrame, low: int = FREE_ID_LOW,
                        high: int = FREE_ID_HIGH) -> DataFrame:
    """Re-key repeated ids, parse dates, standardize street, city and country."""
    rekeyed = reassign_duplicate_ids(profiles, "user_id", "idx", low, high)
    return rekeyed.select(
        "user_id",
        X.parse_timestamp("creation_date").alias("creation_date"),
        "name",
        X.standardize_street("street").alias("street"),
        "state",
        X.standardize_city("city").alias("city"),
        X.user_country("country").alias("country"),
        X.parse_timestamp("birthdate").alias("birthdate"),
        "gender", "device_address", "user_type")


def user_cards_clean(cards: DataFrame, low: int = FREE_ID_LOW,
                     high: int = FREE_ID_HIGH) -> DataFrame:
    """Re-key repeated ids and render card numbers as text zero-padded to 10."""
    rekeyed = reassign_duplicate_ids(cards, "user_id", "idx", low, high)
    return rekeyed.select("user_id", "name",
                          X.zero_pad("credit_card_number", 10).alias("credit_card_number"),
                          "issuing_bank")


def user_jobs_clean(jobs: DataFrame, low: int = FREE_ID_LOW,
                    high: int = FREE_ID_HIGH) -> DataFrame:
    """Re-key repeated ids and give students without a job level the level Student."""
    rekeyed = reassign_duplicate_ids(jobs, "user_id", "idx", low, high)
    filled = impute_where(rekeyed, "job_level", F.col("job_title") == "Student", "Student")
    return filled.select("user_id", "name", "job_title", "job_level")


def user_dimension(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Users present in all three cleaned feeds, matched on exact (user_id, name)."""
    joined = join_composite([profiles, cards, jobs], ["user_id", "name"])
    return joined.select(
        F.col("user_id").alias("USER_ID"),
        F.col("creation_date").alias("USER_CREATION_DATE"),
        F.col("name").alias("USER_NAME"),
        F.col("street").alias("USER_STREET"),
        F.col("state").alias("USER_STATE"),
        F.col("city").alias("USER_CITY"),
        F.col("country").alias("USER_COUNTRY"),
        F.col("birthdate").alias("USER_BIRTHDATE"),
        F.col("gender").alias("USER_GENDER"),
        F.col("device_address").alias("USER_DEVICE_ADDRESS"),
        F.col("user_type").alias("USER_TYPE"),
        F.col("credit_card_number").alias("USER_CREDIT_CARD_NUMBER"),
        F.col("issuing_bank").alias("USER_ISSUING_BANK"),
        F.col("job_title").alias("USER_JOB_TITLE"),
        F.col("job_level").alias("USER_JOB_LEVEL"))


def user_rekey_map(feeds: dict[str, DataFrame], low: int = FREE_ID_LOW,
                   high: int = FREE_ID_HIGH) -> DataFrame:
    """Per feed, the rows that got a new id: feed, idx, old and new id, name."""
    parts = []
    for feed, df in feeds.items():
        changes = rekey_assignments(df, "user_id", "idx", low, high)
        names = df.select("idx", "name")
        parts.append(changes.join(names, "idx").select(
            F.lit(feed).alias("feed"), "idx", F.col("old_id").alias("old_user_id"),
            F.col("new_id").alias("new_user_id"), "name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unused_user_numbers(profiles: DataFrame, low: int = FREE_ID_LOW,
                        high: int = FREE_ID_HIGH) -> DataFrame:
    """Free replacement numbers: the pool minus numbers that profile ids use."""
    return unused_ids(profiles, "user_id", low, high)


def user_join_losses(profiles: DataFrame, cards: DataFrame, jobs: DataFrame) -> DataFrame:
    """Cleaned profiles that miss the user dimension, and which feed lacks them."""
    keys = ["user_id", "name"]
    card_keys = cards.select(*keys).distinct().withColumn("_card", F.lit(True))
    job_keys = jobs.select(*keys).distinct().withColumn("_job", F.lit(True))
    marked = (profiles.select(*keys).join(card_keys, keys, "left").join(job_keys, keys, "left"))
    return (marked.select(*keys, F.col("_card").isNull().alias("missing_card"),
                          F.col("_job").isNull().alias("missing_job"))
            .where(F.col("missing_card") | F.col("missing_job")))
