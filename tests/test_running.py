"""Running aggregates match a Python reference however hot keys are sliced, and slicing balances the load."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from keyloom.plans.running import RunningAggregate, with_running_aggregates
from keyloom.plans.salting import (
    salted_lookup_join,
    salted_grid_join,
    with_group_aggregates,
)
from keyloom.plans.slices import SLICE, SLICE_ROWS, slice_hot_keys, find_hot_keys
from keyloom.session import settings
from tests.support import (
    SMALL_SLICE_CONF,
    assert_same_rows,
    timestamp_from_millis,
    rows_of,
)

SCHEMA = "key STRING, moment TIMESTAMP, seq BIGINT, value BIGINT"
REFERENCE_AGGREGATES = {
    "first": lambda values: values[0],
    "last": lambda values: values[-1],
    "max": max,
    "sum": sum,
}
RUNNING_COLUMNS = {
    f"{kind}_{exclusive}": RunningAggregate(kind, "value", exclusive)
    for kind in REFERENCE_AGGREGATES
    for exclusive in (False, True)
}


def generate_random_rows(seed, count):
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", None, None, *"abcdef"]
    return [
        (
            rng.choice(keys),
            timestamp_from_millis(rng.choice([None, 1, 2, 2, 2])),
            seq,
            rng.choice([None, None, rng.randrange(-9, 99)]),
        )
        for seq in rng.sample(range(-500, 500), count)
    ]


def compute_expected_rows(rows, prior_rows, descending):
    def deduplicate_and_sort(input_rows):
        return sorted(
            set(input_rows),
            key=lambda row: (row[1] is not None, row[1], row[2]),
            reverse=descending,
        )

    values_by_key, result = {}, []
    for row in [*deduplicate_and_sort(prior_rows), *deduplicate_and_sort(rows)]:
        exclusive_frame = values_by_key.get(row[0], [])
        inclusive_frame = values_by_key[row[0]] = exclusive_frame + [row[3]] * (
            row[3] is not None
        )
        result.append(
            (
                *row,
                *(
                    agg_fn(frame) if frame else None
                    for agg_fn in REFERENCE_AGGREGATES.values()
                    for frame in (inclusive_frame, exclusive_frame)
                ),
            )
        )
    return result[len(prior_rows) :]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("n_earlier", [0, 30])
def test_running_aggregates_match_reference(spark, any_slices, descending, n_earlier):
    rows = generate_random_rows(1, 150)
    prior_rows = generate_random_rows(2, n_earlier)
    rows += rows[:20] + [rows[0]] * 80
    result_df = with_running_aggregates(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["moment", "seq"],
        RUNNING_COLUMNS,
        earlier=spark.createDataFrame(prior_rows, SCHEMA) if prior_rows else None,
        distinct=True,
        descending=descending,
    )
    assert_same_rows(
        result_df.collect(), compute_expected_rows(rows, prior_rows, descending)
    )


@pytest.mark.parametrize(
    "n_columns",
    [len(RUNNING_COLUMNS) - 2, len(RUNNING_COLUMNS)],
    ids=["without_sums", "with_sums"],
)
def test_stored_rows_with_duplicates_match_reference(spark, tiny_slices, n_columns):
    rows = generate_random_rows(3, 150)
    rows += rows[:20] + [rows[0]] * 80
    columns = dict(list(RUNNING_COLUMNS.items())[:n_columns])
    stored_df = spark.createDataFrame(rows, SCHEMA)
    result_df = with_running_aggregates(
        stored_df, ["key"], ["moment", "seq"], columns, distinct=True, stored=True
    )
    assert_same_rows(
        result_df.collect(),
        [
            row[: len(result_df.columns)]
            for row in compute_expected_rows(rows, [], False)
        ],
    )


def test_heavily_duplicated_stored_row_does_not_skew_slices(spark):
    df = spark.range(90_000).selectExpr("0 AS key", "IF(id % 3 = 0, -1, id) AS seq")
    with settings(spark, {SLICE_ROWS: 2000}):
        slice_sizes_df = (
            slice_hot_keys(df, ["key"], ["seq"], distinct=True, stored=True)
            .cut.groupBy(SLICE)
            .count()
        )
    total_rows, max_slice_rows = slice_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 60_001
    assert max_slice_rows < 9000


def test_stored_hot_key_payloads_are_shuffled_once_and_not_checkpointed(
    spark, tiny_slices, capsys
):
    df = spark.range(200).selectExpr(
        "id % 2 AS key", "id AS seq", "md5(STRING(id)) AS payload"
    )
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["seq"],
        {"top": RunningAggregate("max", "seq")},
        distinct=True,
        stored=True,
    )
    result_df.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*payload", plan)) == 1
    assert not re.search(r"ExistingRDD.*\nOutput .*payload", plan)


def test_running_aggregates_without_partition_key(spark, any_slices):
    result_df = with_running_aggregates(
        spark.range(100), [], ["id"], {"total": RunningAggregate("sum", "id")}
    )
    assert_same_rows(result_df.collect(), [(n, n * (n + 1) // 2) for n in range(100)])


@pytest.mark.parametrize(
    "order",
    [
        "id",
        "timestamp_micros(id * id)",
        "CAST(timestamp_micros(id) AS TIMESTAMP_NTZ)",
        "date_from_unix_date(CAST(id % 2 AS INT))",
        "CAST(NULL AS TIMESTAMP)",
    ],
)
def test_hot_key_is_sliced_evenly(spark, order):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", f"{order} AS moment", "id"
    )
    with settings(spark, {SLICE_ROWS: 2000}):
        slices = slice_hot_keys(df, ["key"], ["moment", "id"])
    slice_sizes_df = slices.rows.groupBy("key", SLICE).count()
    assert len(slices.hot_keys.hashes) == 1
    assert slice_sizes_df.agg(F.sum("count")).first()[0] == 90_000
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4000


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "IF(id % 3 = 0, -1, id) AS seq"
    )
    with settings(spark, {SLICE_ROWS: 2000}):
        assert slice_hot_keys(df, ["key"], ["seq"], distinct=True).cut.count() == 1


def test_large_keys_below_per_task_share_are_not_hot(spark):
    with settings(spark, {SLICE_ROWS: 100}):
        assert not find_hot_keys(
            spark.range(200_000).selectExpr("id % 200 AS key"), ["key"]
        )


@pytest.mark.parametrize(
    "order",
    [
        "STRING(id)",
        "BINARY(STRING(id))",
        "CAST(id / 7 AS DECIMAL(9, 3))",
        "IF(id = 9, DOUBLE('NaN'), -id / 7)",
    ],
)
def test_sliced_hot_key_matches_unsliced_for_any_sort_column_type(spark, order):
    df = spark.range(120).selectExpr(
        "1 AS key", f"IF(id = 5, NULL, {order}) AS place", "id AS value"
    )
    unsliced_rows = with_running_aggregates(
        df, ["key"], ["place"], RUNNING_COLUMNS
    ).collect()
    with settings(spark, SMALL_SLICE_CONF):
        assert (
            slice_hot_keys(df, ["key"], ["place"]).cut.select(SLICE).distinct().count()
            > 5
        )
        assert_same_rows(
            with_running_aggregates(df, ["key"], ["place"], RUNNING_COLUMNS).collect(),
            unsliced_rows,
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, tiny_slices, how):
    df = spark.range(120).selectExpr("IF(id < 90, nullif(id % 3, 2), id) AS key", "id")
    lookup_df = spark.range(0, 120, 2).selectExpr(
        "id AS key", "explode(array('x', 'y')) AS tag"
    )
    assert_same_rows(
        salted_lookup_join(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark, tiny_slices):
    df = spark.range(300).selectExpr("IF(id < 100, 0, id) AS key", "id")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        actual = rows_of(
            with_group_aggregates(df, "key", "count(*) AS n").select(
                "id", "n", spark_partition_id()
            )
        )
    assert_same_rows(
        [row[:2] for row in actual],
        [(row_id, 100 if row_id < 100 else 1) for row_id in range(300)],
    )
    assert len({partition_id for _, n, partition_id in actual if n > 1}) > 1


def test_salted_grid_join_emits_each_match_once_and_spreads_hot_key(spark, tiny_slices):
    df = spark.range(64).selectExpr(
        "IF(id < 60, 0, id) AS key", "IF(id < 60, 60, 1) AS n", "id"
    )
    joined_df = salted_grid_join(df, df.withColumnRenamed("id", "other"), "key", "n")
    actual = rows_of(joined_df.select("id", "other", spark_partition_id()))
    expected = [
        (left_id, right_id)
        for left_id in range(64)
        for right_id in range(64)
        if left_id == right_id or max(left_id, right_id) < 60
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert (
        len({partition_id for left_id, _, partition_id in actual if left_id < 60}) > 2
    )
