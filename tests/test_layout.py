"""Tests for per-task workload in table clustering and file numbering. Pings are synthetic."""

from fleetwake.plans import layout
from fleetwake.schemas import PING_KEY
from fleetwake.session import materialize
from tests.support import (
    at,
    get_physical_plan,
    create_pings_df,
    setting,
    collect_sorted_rows,
)


def test_clustering_adds_a_file_for_remainder_rows(spark, env):
    env.silver.append(
        create_pings_df(spark, *(("A", 0.0, 0.0, at(minute)) for minute in range(99)))
    )
    layout.cluster_by_truck(env, across_days=True, file_rows=10)
    assert (
        layout.with_file_numbers(env.silver, PING_KEY)
        .select("file_no")
        .distinct()
        .count()
        == 10
    )


def test_file_numbering_does_not_sort_or_shuffle_data_rows(spark, env, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(layout, "materialize", capture_plan)
    for minute_by_truck in ({"A": 3, "B": 1}, {"A": 2, "C": 4}):
        env.silver.append(
            create_pings_df(
                spark,
                *(
                    (truck_id, 0.0, 0.0, at(minute_by_truck[truck_id]))
                    for truck_id in minute_by_truck
                )
            )
        )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        numbered_df = layout.with_file_numbers(env.silver, PING_KEY)
        assert "Exchange hashpartitioning(_file" not in get_physical_plan(numbered_df)
    assert "HashAggregate" in plans[0].rpartition("Sort [")[2]
    expected = [("A", 1), ("A", 2), ("B", 2), ("C", 1)]
    assert collect_sorted_rows(numbered_df.select("truck_id", "file_no")) == expected
