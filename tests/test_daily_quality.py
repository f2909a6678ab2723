"""Test that duplicate detection scales by adding partitions rather than enlarging them."""

import re

from tests.support import (
    create_df,
    limits,
    make_line,
    get_executed_plan,
    collect_sorted_tuples,
)
from tillwise.operators.quality import compute_daily_quality


def test_aggregates_only_after_shuffle_sized_by_row_count(spark):
    lines_df = create_df(
        spark, [make_line(str(i % 700) if i % 700 else None) for i in range(1010)]
    )
    with limits(spark, {"spark.tillwise.taskRows": 10}):
        report_df = compute_daily_quality(lines_df)
    plan = get_executed_plan(report_df)
    num_partitions = max(101, spark.sparkContext.defaultParallelism)
    first_shuffle = plan[plan.rindex("Exchange") :]
    assert re.match(
        rf"Exchange hashpartitioning\(.*, {num_partitions}\)", first_shuffle
    )
    assert "Aggregate" not in first_shuffle
    assert collect_sorted_tuples(report_df.drop("loaded_on")) == [
        (1010, 2, 0, 0, 310, 1010)
    ]
