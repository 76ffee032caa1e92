"""Estimated subscribers per range of days, against exact counts over made-up records."""

from __future__ import annotations

import random

from quarry.plans import subscriber_days


def test_ranges_are_close_to_exact_counts_as_days_are_added(spark, scratch_dir):
    choose = random.Random(1)
    days = {d: {choose.randrange(9000) for _ in range(choose.choice([1, 40, 5000]))} for d in range(1, 7)}
    schema = "file_name string, record_id string"
    for part in ((1, 2, 3, 4), (5, 6), (6,)):
        rows = [(f"a_201903{d:02}_0.csv", f"r{k}") for d in part for k in days[d]] * 2
        rows += [("undated.csv", "x"), ("a_20190399_0.csv", "x"), ("a_20190301_0.csv", None)]
        subscriber_days.write_day_sketches(spark.createDataFrame(rows, schema), f"{scratch_dir}/days")
    got = {(r.first_day.day, r.last_day.day): r.n_subscribers for r in subscriber_days.period_counts(
        spark.read.schema(subscriber_days.SKETCHES).parquet(f"{scratch_dir}/days")).collect()}
    assert len(got) == 21
    for (first, last), estimate in got.items():
        exact = len(set().union(*(days[d] for d in range(first, last + 1))))
        assert abs(estimate - exact) <= 0.05 * exact
