"""Test each query against its reference SQL on sample, edge-case and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from fleetwake import queries
from fleetwake.operators.slices import SLICE_ROWS_CONF_KEY
from fleetwake.sources.extracts import read_extract
from tests.support import (
    FORBIDDEN_PLAN_OPERATORS,
    TINY_SLICE_ROWS,
    assert_matches_sql,
    get_physical_plan,
    get_reference_sql,
)

QUERIES = queries.get_queries_by_name()
# Queries without reference SQL are tested elsewhere; here they only run against empty input.
CASES = [
    (name, extracts)
    for extracts in ("sample", "awkward", "empty")
    for name, query in QUERIES.items()
    if get_reference_sql(query) or extracts == "empty"
]


def check(query, spark, data_dir: str) -> None:
    result_df = query(spark, data_dir)
    sql = get_reference_sql(query)
    if sql:
        assert_matches_sql(result_df, data_dir, sql)
    else:
        assert result_df.isEmpty()
    plan = get_physical_plan(result_df)
    assert [op for op in FORBIDDEN_PLAN_OPERATORS if op in plan] == []


@pytest.fixture(scope="module")
def inner_plans():
    """Capture the physical plan of each write and checkpoint on the edge-case extracts.

    Includes plans executed within micro-batches.
    """
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(instance, *args, **kwargs):
            df = get_df(instance)
            if df.sparkSession.conf.get(SLICE_ROWS_CONF_KEY, None):
                plans.append(get_physical_plan(df))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        patched_parquet = with_plan_capture(
            DataFrameWriter.parquet, lambda writer: writer._df
        )
        monkeypatch.setattr(DataFrameWriter, "parquet", patched_parquet)
        monkeypatch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_capture(DataFrame.checkpoint, lambda df: df),
        )
        yield plans


@pytest.fixture(scope="module")
def checks(request, spark, inner_plans):
    """Run the selected cases concurrently, since each mostly waits on small Spark jobs."""
    tiny_slice_session = spark.newSession()
    tiny_slice_session.conf.set(SLICE_ROWS_CONF_KEY, TINY_SLICE_ROWS)
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.originalname == test_query_matches_its_sql.__name__:
            name, extracts = item.callspec.params.values()
            session = tiny_slice_session if extracts == "awkward" else spark
            data_dir = request.getfixturevalue(f"{extracts}_dir")
            futures[name, extracts] = pool.submit(
                check, QUERIES[name], session, data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, extracts", CASES)
def test_query_matches_its_sql(checks, name, extracts):
    checks[name, extracts].result()


def test_intermediate_plans_have_no_cross_joins_or_row_wise_python_udfs(
    spark, awkward_dir, tiny_slices, inner_plans
):
    initial_plan_count = len(inner_plans)
    QUERIES["silver_merge"](spark, awkward_dir)
    assert any("LeftAnti" in plan for plan in inner_plans[initial_plan_count:])
    assert [
        plan
        for plan in inner_plans
        if any(op in plan for op in FORBIDDEN_PLAN_OPERATORS)
    ] == []


def test_reads_extracts_from_multi_file_directories(spark, sample_dir, tmp_path):
    for name in ("ping_history", "truck_details", "stored_positions"):
        extract_df = read_extract(spark, sample_dir, name)
        extract_df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    query = QUERIES["gold_current_position"]
    assert_matches_sql(
        query(spark, f"{tmp_path}/"), sample_dir, get_reference_sql(query)
    )


def test_position_report_is_sorted_by_truck_id(spark, awkward_dir):
    rows = QUERIES["position_report"](spark, awkward_dir).collect()
    assert [row.truck_id for row in rows] == sorted(row.truck_id for row in rows)
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
