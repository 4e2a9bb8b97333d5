"""Query plan regression tests that guard the core operators' performance at scale."""

import pytest

from keyloom.queries import all_queries
from keyloom.sources.offsets import StartPosition, filter_from_position
from keyloom.sources.topics import FolderTopic
from tests.support import get_query_plan

EXPECTED_SHUFFLE_COUNTS = {
    "topic_table_scan": 0,
    "latest_per_key": 1,
    "latest_event_product": 1,
    "latest_table_join": 1,
    "latest_table_join_changes": 1,
    "latest_value_join": 1,
    "event_time_asof_join": 1,
    "arrival_order_conflicts": 1,
    "upsert_changelog": 1,
    "removed_members": 1,
    "membership_deltas": 1,
    "last_write_wins": 1,
    "membership_as_of": 1,
    "split_key_audit": 1,
}


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    return lambda name: get_query_plan(
        all_queries()[name](spark, str(awkward_dir)), capsys
    )


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_operators_run_in_jvm_with_at_most_one_shuffle(plan, name, shuffles):
    plan_text = plan(name)
    assert plan_text.count("Exchange ") == shuffles
    for expensive_node in (
        "Python",
        "Arrow",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert expensive_node not in plan_text


def test_filters_do_not_repeat_json_parsing(plan):
    assert plan("filter_rows").count("RLIKE") == 1


def test_latest_table_join_uses_partial_aggregation(plan):
    assert "partial_max_by" in plan("latest_table_join")


@pytest.mark.parametrize(
    "name",
    [
        "partition_offset_audit",
        "split_key_audit",
        "watermark_loss_report",
        "replay_order",
    ],
)
def test_audits_prune_record_value_column(plan, name):
    assert "record_value" not in plan(name)


def test_start_seq_filter_is_pushed_down_to_scan(spark, awkward_dir, capsys):
    records = FolderTopic(str(awkward_dir / "family_log.parquet")).read(spark)
    assert "GreaterThanOrEqual(seq,100)" in get_query_plan(
        filter_from_position(records, StartPosition.at_seq(100)), capsys
    )
