"""Tests that every job with a SQL spec returns exactly the spec's columns, types and rows.

Query plans, including those for writes, must avoid cross joins and run entirely in the JVM.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import TABLES, USERS, generate_edge_case_extracts
from tests.helpers import (
    assert_matches_sql,
    get_current_plan,
    collect_dicts,
    get_expected_rows,
    write_extracts,
)
from vaultmere.registry import JOBS
from vaultmere.sql_specs import has_sql_spec


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(spark, request):
    """Yield futures comparing each selected job to its SQL spec on one dataset, four at a time.

    Broadcast joins are disabled for the edge-case extracts to exercise the large-table code paths.
    """
    source = request.getfixturevalue(f"{request.param}_source")
    session = spark.newSession()
    if request.param == "awkward":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def check_plan(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|Pandas", get_current_plan(df)
        )
        return df

    def compare(job):
        result_df = JOBS[job](session, source)
        assert_matches_sql(result_df, source, job)
        check_plan(result_df)

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    cases = (item.callspec.params for item in tests)
    selected_jobs = [
        case["job"] for case in cases if case["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch:
        checked_write = property(lambda df: DataFrameWriter(check_plan(df)))
        patch.setattr(type(spark.range(0)), "write", checked_write)
        pool = ThreadPoolExecutor(4)
        yield {job: pool.submit(compare, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if has_sql_spec(name)])
def test_job_matches_sql_spec(comparisons, job):
    comparisons[job].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["unused_grants", "reads_without_grant"])
def test_job_matches_sql_spec_for_user_in_many_groups(spark, tmp_path, job):
    extracts = generate_edge_case_extracts(seed=1)
    extracts["group_members"] = [
        {"group_name": f"project{i}", "member_name": USERS[0], "member_type": "USER"}
        for i in range(1000)
    ]
    extracts["catalog_grants"] = [
        {
            "grantee": f"project{i}",
            "privilege_type": "SELECT",
            "table_catalog": "corebank",
            "table_schema": "gold",
            "table_name": TABLES[i % len(TABLES)],
        }
        for i in range(1100)
    ]
    source = write_extracts(tmp_path, **extracts)
    assert_matches_sql(JOBS[job](spark, source), source, job)


@pytest.mark.parametrize(
    ("job", "sort_columns"),
    [
        ("dq_results", ["status", "check_name"]),
        ("audit_recent", ["event_time", "user_email", "action_name", "object_name"]),
        (
            "lineage_recent",
            ["event_time", "source_table_full_name", "target_table_full_name"],
        ),
        ("column_tags_report", ["table_name", "column_name"]),
        ("privileges_report", ["table_schema", "table_name", "grantee"]),
    ],
)
def test_report_sort_order_matches_sql_spec(spark, awkward_source, job, sort_columns):
    def get_sort_keys(rows):
        return [[row[column] for column in sort_columns] for row in rows]

    actual_rows = collect_dicts(JOBS[job](spark, awkward_source))
    assert get_sort_keys(actual_rows) == get_sort_keys(
        get_expected_rows(awkward_source, job)
    )
