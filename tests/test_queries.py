"""Tests that every deterministic query matches its reference SQL."""

import pyarrow.parquet as pq
import pytest

from keyloom.queries import all_queries, get_reference_sql
from tests.support import (
    SMALL_SLICE_CONF,
    assert_matches_sql,
    submit_checks_concurrently,
)

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def make_comparator(data_dir):
    def compare(spark, name):
        return assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, str(data_dir)),
            get_reference_sql(QUERIES_WITH_SQL[name]),
            data_dir,
        )

    return compare


@pytest.fixture(scope="module")
def typical(request, data_root):
    yield from submit_checks_concurrently(
        request, make_comparator(data_root / "sf0.001")
    )


@pytest.fixture(scope="module")
def awkward(request, awkward_dir):
    conf = {**SMALL_SLICE_CONF, "spark.sql.session.timeZone": "America/New_York"}
    yield from submit_checks_concurrently(request, make_comparator(awkward_dir), conf)


@pytest.fixture(scope="module")
def empty(request, awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for path in awkward_dir.iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    yield from submit_checks_concurrently(request, make_comparator(data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(typical, name):
    typical[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_split_hot_keys_and_non_utc_time_zone(
    awkward, name
):
    assert awkward[name].result(), "the captures should give every query some rows"


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_data(empty, name):
    empty[name].result()
