"""Tests that queries with a SQL equivalent match its results and have scalable physical plans."""

import re

import pytest

from ordermill.plans.delivery import queries as delivery
from ordermill.plans.exploration import queries as exploration
from ordermill.plans.orders import queries as orders
from ordermill.plans.plain_sql import build_standalone_sql, statement_files
from ordermill.plans.review import queries as review
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_physical_plan,
    collect_records,
)

SQL_BACKED_FUNCTIONS = [
    getattr(module, name)
    for module in (orders, exploration, review, delivery)
    for name in statement_files()
    if hasattr(module, name)
]


@pytest.mark.parametrize("export", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", SQL_BACKED_FUNCTIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, export):
    data_dir = request.getfixturevalue(export)
    expected = (
        create_duckdb_connection(data_dir)
        .sql(build_standalone_sql(query.__name__))
        .to_arrow_table()
    )
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_records(result_df), expected.to_pylist())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


def test_query_scans_only_required_tables_and_columns(spark, tiny_dir):
    plan = get_physical_plan(exploration.late_rate_by_seller(spark, tiny_dir))
    assert plan.count("ReadSchema") == 2
    assert (
        "ReadSchema: struct<order_id:string,order_item_id:int,seller_id:string>" in plan
    )
    assert "EqualTo(order_status,delivered)" in plan
