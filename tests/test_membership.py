"""Tests for deriving member views from family snapshots on batch and streaming DataFrames."""

from datetime import timedelta

from keyloom.analytics import membership_audits, membership_history
from keyloom.operators import membership
from keyloom.operators.records import from_records
from keyloom.plans.slices import HotKeys
from tests.support import (
    assert_same_rows,
    timestamp_from_millis,
    create_records_df,
    get_query_plan,
    record,
    rows_of,
    snapshot,
)

IN_ORDER_SNAPSHOTS = [
    snapshot(1, "f1", "AB", 100),
    snapshot(2, "f2", "BC", 200),
    snapshot(3, "f1", "A", 300),
    snapshot(4, "f2", "", 400),
    snapshot(5, "f3", "AA", 500),
    snapshot(6, "f3", "", 500),
]
OUT_OF_ORDER_SNAPSHOTS = [
    snapshot(1, "f", "AB", 200),
    snapshot(2, "f", "AC", 100),
    snapshot(3, "f", "A", 300),
]


def steps_of(records):
    return membership.compute_transitions(membership.decode_snapshots(records).accepted)


def history_of(records):
    views = membership.member_view_history(
        membership.membership_deltas(steps_of(records))
    )
    display_expr = (
        "array_join(transform(family_states, members -> array_join(members, '')), ' ')"
    )
    return views.selectExpr(
        "seq", "member_id", f"{display_expr} AS shown", "applied", "changed"
    )


def test_views_reflect_in_order_snapshots(evaluate):
    assert [row[:3] for row in evaluate(history_of, IN_ORDER_SNAPSHOTS)] == [
        (1, "A", "AB"),
        (1, "B", "AB"),
        (2, "B", "AB BC"),
        (2, "C", "BC"),
        (3, "A", "A"),
        (3, "B", "BC"),
        (4, "B", ""),
        (4, "C", ""),
        (5, "A", "A A"),
        (6, "A", "A"),
    ]


def test_late_snapshot_keeps_newer_entries_but_becomes_diff_baseline(evaluate):
    assert evaluate(
        history_of,
        [
            *OUT_OF_ORDER_SNAPSHOTS,
            snapshot(4, "f", "C", None),
            snapshot(5, "f", "A", 300),
        ],
    ) == [
        (1, "A", "AB", True, True),
        (1, "B", "AB", True, True),
        (2, "A", "AB", False, False),
        (2, "B", "AB", False, False),
        (2, "C", "AC", True, True),
        (3, "A", "A", True, True),
        (3, "C", "", True, True),
        (4, "A", "A", False, False),
        (4, "C", "", False, False),
        (5, "A", "A", True, False),
        (5, "C", "", True, False),
    ]


def test_hot_member_views_are_distributed_across_tasks(spark):
    deltas = spark.range(3000).selectExpr(
        "'hub' member_id",
        "STRING(id) family_id",
        "id seq",
        "timestamp_seconds(id) record_ts",
        "array('hub') members",
    )
    views = membership.member_view_history(deltas)
    sizes = views.selectExpr(
        "seq", "size(family_states) AS size", "spark_partition_id() AS task"
    ).toPandas()
    assert sizes.sort_values("seq")["size"].tolist() == list(range(1, 3001))
    assert sizes.groupby("task")["size"].sum().max() < 0.4 * sizes["size"].sum()


def test_views_for_members_in_few_families_use_one_shuffle(spark, capsys):
    deltas = spark.range(100).selectExpr(
        "STRING(id % 10) member_id",
        "STRING(id % 3) family_id",
        "id seq",
        "NULL record_ts",
        "array('A') members",
    )
    assert (
        get_query_plan(membership.member_view_history(deltas), capsys).count(
            "Exchange "
        )
        == 1
    )


def test_views_are_independent_of_hot_key_selection(spark, monkeypatch):
    deltas = spark.range(1000).selectExpr(
        "IF(id % 2 = 0, 'hub', nullif(STRING(id % 50), '1')) member_id",
        "STRING(id % 700) family_id",
        "id seq",
        "timestamp_seconds(id * 7 % 11) record_ts",
        "IF(id % 9 = 0, NULL, array(STRING(id))) members",
    )
    prior_entries = membership.winning_entries(deltas.where("seq < 300"))
    new_deltas = deltas.where("seq >= 300")
    expected = membership.member_view_history(
        new_deltas, earlier=prior_entries, hot_keys=HotKeys()
    ).collect()
    assert_same_rows(
        membership.member_view_history(new_deltas, earlier=prior_entries).collect(),
        expected,
    )
    monkeypatch.setattr(membership, "_NAMED_MEMBERS", 1)
    assert_same_rows(
        membership.member_view_history(new_deltas, earlier=prior_entries).collect(),
        expected,
    )


def test_only_changes_matches_filtered_history_with_nulls_and_duplicates(
    spark, any_slices
):
    deltas = spark.range(200).selectExpr(
        "IF(id % 2 = 0, 'hub', nullif(STRING(id % 50), '1')) member_id",
        "nullif(STRING(id % 3), '0') family_id",
        "id seq",
        "IF(id % 11 = 0, NULL, timestamp_seconds(id DIV 10 + id % 4)) record_ts",
        "IF(id % 7 = 0, NULL, array(STRING(id DIV 40))) members",
    )
    prior_entries = membership.winning_entries(deltas.where("seq < 50"))
    new_deltas = deltas.where("seq >= 50")
    new_deltas = new_deltas.union(new_deltas.where("seq % 5 = 0"))
    full_history = membership.member_view_history(
        new_deltas, earlier=prior_entries, hot_keys=HotKeys()
    ).collect()
    expected = [row for row in full_history if row.changed]
    assert (
        0 < len(expected) < sum(row.applied for row in full_history) < len(full_history)
    )
    assert_same_rows(
        membership.member_view_history(
            new_deltas, earlier=prior_entries, only_changes=True
        ).collect(),
        expected,
    )


def test_invalid_record_is_not_treated_as_empty_family(evaluate):
    def find_removals(records):
        return membership.removed_members(steps_of(records)).select(
            "seq", "member_id", "previous_seq"
        )

    records = [
        snapshot(1, "f", "AB"),
        record(2, "f", {}),
        record(3, "f", None),
        snapshot(4, "f", "B"),
    ]
    assert evaluate(find_removals, records) == [(4, "A", 1)]


def test_repair_tombstones_remove_stale_memberships_caused_by_late_snapshot(spark):
    transitions = steps_of(create_records_df(spark, OUT_OF_ORDER_SNAPSHOTS))
    stale = membership_audits.find_stale_memberships(transitions)
    assert rows_of(stale) == [
        ("B", "f", 1, timestamp_from_millis(200), 3, timestamp_from_millis(300))
    ]

    tombstones = membership_audits.build_repair_tombstones(stale)
    schema = "family_id STRING, members ARRAY<STRING>"
    repairs = from_records(
        tombstones, schema, key="member_id", keep=["seq", "record_ts"]
    )
    entries = membership.winning_entries(
        membership.membership_deltas(transitions).unionByName(repairs)
    )
    views = membership.member_views(entries)
    assert sorted(rows_of(views)) == [("A", [["A"]]), ("B", []), ("C", [])]


def test_moves_exclude_same_family_rejoins_and_use_inclusive_time_limit(spark):
    records = [
        snapshot(1, "home", "AB", 0),
        snapshot(2, "home", "", 10),
        snapshot(3, "home", "A", 20),
        snapshot(4, "home", "", 30),
        snapshot(5, "home", "A", 40),
        snapshot(6, "away", "A", 110),
        snapshot(7, "away", "AB", 111),
    ]
    timeline = membership_history.build_timeline(
        membership.decode_snapshots(create_records_df(spark, records)).accepted
    )
    moves = membership_history.find_moves_between_families(
        timeline, timedelta(milliseconds=100)
    )
    assert sorted(rows_of(moves.select("member_id", "leave_seq", "to_family"))) == [
        ("A", 2, "away"),
        ("A", 4, "away"),
    ]
