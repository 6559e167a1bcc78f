"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from hiringlake.queries.catalog import QUERIES
from tests import samples
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.conftest import NO_BROADCAST_SETTINGS
from tests.plans import executed_plans

# The edge-case ("odd") tables also exercise the large-data code paths, in a time zone far from UTC.
SETTINGS = {
    "supplied": {},
    "odd": {**NO_BROADCAST_SETTINGS, "spark.sql.session.timeZone": "Pacific/Auckland"},
    "empty": {"spark.sql.shuffle.partitions": "1"},
}
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "supplied": data_dir / "sf0.01",
        "odd": samples.write_tables(
            tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(dataset, query_name):
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(f"query {query_name}")
        session = spark.newSession()
        for key, value in SETTINGS[dataset].items():
            session.conf.set(key, value)
        result = QUERIES[query_name](session, str(folders[dataset])).drop("comment_key")
        return result, result.collect()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query(runs, folders, tables, name):
    result, rows = runs[tables, name].result()
    if get_reference_sql(name):
        assert_matches_sql(
            result.columns, rows, folders[tables], get_reference_sql(name)
        )
    assert bool(rows) == (tables != "empty")


def test_executed_plans_contain_no_forbidden_operators(spark, runs, event_log):
    wait(runs.values())
    violations = defaultdict(set)
    for tag, plan in executed_plans(spark, event_log, "query "):
        violations[tag].update(
            operator for operator in FORBIDDEN_OPERATORS if operator in plan
        )
    assert violations == {f"query {name}": set() for _, name in runs}
