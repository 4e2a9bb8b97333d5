"""Streaming jobs give the same result when input arrives in chunks, across restarts and crashes."""

import random
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from keyloom.queries import _captures, all_queries, get_reference_sql
from keyloom.session import scratch_folder
from keyloom.sources.topics import FolderTopic
from tests.awkward_captures import TOPICS
from tests.support import (
    SMALL_SLICE_CONF,
    assert_matches_sql,
    assert_same_rows,
    append_to_topic,
    remove_last_commit,
    submit_checks_concurrently,
)

ORDER_DEPENDENT_JOBS = [
    "event_time_watermark",
    "keyed_co_process",
    "keyed_flat_map",
    "keyed_map",
    "latest_product_job",
    "membership_job",
    "membership_late_start_job",
    "mirrored_join_job",
    "product_chain_job",
    "stream_fresh_value_join",
    "stream_membership_changes",
    "stream_resend_filter",
    "stream_state_expiry",
]
ORDER_INDEPENDENT_JOBS = [
    "append_sink",
    "approx_distinct_keys",
    "approx_hot_keys",
    "computed_column_job",
    "fan_in_union",
    "stream_family_edit_sessions",
    "stream_family_size_counts",
    "stream_family_table",
    "stream_hourly_totals",
    "stream_join_timeouts",
    "stream_kinship_components",
    "stream_product_totals",
    "stream_sql_join_job",
    "table_append_sink",
    "topic_scan",
    "upsert_sink",
]
TWO_INPUT_JOBS = [
    "keyed_co_process",
    "latest_product_job",
    "mirrored_join_job",
    "stream_fresh_value_join",
    "stream_state_expiry",
]


def by_arrival(rows):
    """Split rows into three chunks by seq, delaying some duplicates until the last chunk."""
    chunks, seen = [[], [], []], set()
    for row in rows:
        delayed = row["seq"] in seen and row["seq"] % 2
        chunks[2 if delayed else (row["seq"] > 150) + (row["seq"] > 300)].append(row)
        seen.add(row["seq"])
    return chunks


def at_random(rows):
    rows = random.Random(3).sample(rows, len(rows))
    return [rows[:40], rows[40:120], rows[120:]]


@pytest.fixture(scope="module")
def comparison_with(awkward_dir, tmp_path_factory):
    """Run a query after each chunk in the same scratch directory, which restarts its job. One batch is replayed."""
    scratch_dir_by_session = {}

    def compare(split_fn, spark, name):
        query = all_queries()[name]
        data_dir = tmp_path_factory.mktemp(f"{name}-data")
        scratch_dir_by_session[spark] = tmp_path_factory.mktemp(f"{name}-pieces")
        shutil.copy(awkward_dir / "consumer_offsets.parquet", data_dir)
        chunks = {
            table: split_fn(pq.read_table(awkward_dir / f"{table}.parquet").to_pylist())
            for table in TOPICS
        }
        for step in range(3):
            for table in TOPICS:
                append_to_topic(data_dir / f"{table}.parquet", chunks[table][step])
            if step == 2:
                remove_last_commit(scratch_dir_by_session[spark] / "checkpoint")
            result_df = query(spark, str(data_dir))

        if get_reference_sql(query):
            assert_matches_sql(result_df, get_reference_sql(query), awkward_dir)
        else:
            scratch_dir_by_session[spark] = tmp_path_factory.mktemp(f"{name}-whole")
            assert_same_rows(
                result_df.collect(), query(spark, str(awkward_dir)).collect()
            )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            _captures,
            "scratch_folder",
            lambda spark, purpose: str(scratch_dir_by_session[spark]),
        )
        yield lambda split_fn: partial(compare, split_fn)


@pytest.fixture(scope="module")
def ordered(request, comparison_with):
    yield from submit_checks_concurrently(
        request, comparison_with(by_arrival), SMALL_SLICE_CONF
    )


@pytest.fixture(scope="module")
def shuffled(request, comparison_with):
    yield from submit_checks_concurrently(
        request, comparison_with(at_random), SMALL_SLICE_CONF
    )


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_restarts_with_chunks_in_arrival_order(ordered, name):
    ordered[name].result()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_restarts_with_chunks_in_random_order(shuffled, name):
    shuffled[name].result()


@pytest.fixture(scope="module")
def file_by_file(request, awkward_dir, tmp_path_factory):
    """Split each job's two inputs into files at different seq boundaries, and read one file per micro-batch."""
    data_dir = tmp_path_factory.mktemp("uneven-files")
    for table, rows_per_file in zip(
        [*_captures.TEXTS, *_captures.FACTORS], [110, 250, 200, 120]
    ):
        rows = (
            pq.read_table(awkward_dir / f"{table}.parquet").sort_by("seq").to_pylist()
        )
        for start in range(0, len(rows), rows_per_file):
            append_to_topic(
                data_dir / f"{table}.parquet", rows[start : start + rows_per_file]
            )

    def compare(spark, name):
        result_df = all_queries()[name](spark, str(data_dir))
        assert_matches_sql(
            result_df, get_reference_sql(all_queries()[name]), awkward_dir
        )
        return {path.split("/")[-2] for path in result_df.inputFiles()}

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(_captures, "FolderTopic", partial(FolderTopic, files_per_batch=1))
        patch.setattr(_captures, "scratch_folder", scratch_folder)
        yield from submit_checks_concurrently(request, compare)


@pytest.mark.parametrize("name", TWO_INPUT_JOBS)
def test_one_file_per_batch_matches_single_batch_result(file_by_file, name):
    assert len(file_by_file[name].result()) == 3
