"""Delivery curves and sales breaks against definitions evaluated in plain Python."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from starforge.plans import jobs
from tests.helpers import data_dir

DAY0 = dt.date(2024, 1, 1)


def test_jobs_run_on_odd_rows(spark):
    for job in (jobs.delivered_share_by_day, jobs.merchant_sales_breaks):
        rows = job(spark, data_dir("odd"))
        assert rows.count() == rows.select(*rows.columns[:2]).distinct().count() > 0
