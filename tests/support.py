"""Test helpers for building small topics and comparing results."""

import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from keyloom.plans.slices import SLICE_ROWS
from keyloom.sources.topics import FolderTopic
from tests.awkward_captures import RECORD_ARROW_SCHEMA

# Lower the per-task row threshold so small inputs exercise the large-input code paths.
SMALL_SLICE_CONF = {SLICE_ROWS: 12}


def submit_checks_concurrently(request, check, options=None):
    """Submit ``check(spark, name)`` for each selected test that uses the fixture, and yield the futures by ``name``.

    Small queries are dominated by single-threaded planning, so they run concurrently in separate sessions.
    """
    spark = request.getfixturevalue("spark")
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_check(name):
        session = spark.newSession()
        for option, value in (options or {}).items():
            session.conf.set(option, value)
        return check(session, name)

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def timestamp_from_millis(millis):
    """Convert epoch milliseconds to a naive datetime, passing None through."""
    return (
        None
        if millis is None
        else datetime(1970, 1, 1) + timedelta(milliseconds=millis)
    )


def record(seq, key, value, ts=None, partition=0, topic="topic"):
    """Build a captured record with ``seq`` as its offset. Strings are encoded as UTF-8 and dicts as JSON."""

    def as_bytes(data):
        data = json.dumps(data) if isinstance(data, dict) else data
        return data.encode() if isinstance(data, str) else data

    return dict(
        zip(
            RECORD_ARROW_SCHEMA.names,
            (
                seq,
                topic,
                partition,
                seq,
                timestamp_from_millis(ts),
                as_bytes(key),
                as_bytes(value),
            ),
        )
    )


def snapshot(seq, family_id, members, ts=None):
    return record(seq, family_id, {"familyMemberRefs": list(members)}, ts)


def create_records_df(spark, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), RECORD_ARROW_SCHEMA)
    )


def append_to_topic(topic_dir, records):
    """Append records to a topic directory as a new Parquet file and return the topic."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(topic_dir.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(records), RECORD_ARROW_SCHEMA),
        topic_dir / f"_{filename}",
    )
    (topic_dir / f"_{filename}").rename(topic_dir / filename)
    return FolderTopic(str(topic_dir))


def read_topic_messages(spark, topic, *sort_cols):
    """Return a topic's (key, value) pairs as strings, ordered by ``sort_cols`` and then by key."""
    sorted_df = topic.read_output(spark).orderBy(*sort_cols, "record_key")
    return rows_of(
        sorted_df.selectExpr(
            "CAST(record_key AS STRING)", "CAST(record_value AS STRING)"
        )
    )


def rows_of(df):
    return [tuple(row) for row in df.collect()]


def max_rows_per_task(df):
    """Return the row count of the largest partition when the DataFrame is fully evaluated."""
    return max(
        Counter(
            row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
        ).values()
    )


def remove_last_commit(checkpoint):
    """Delete the checkpoint's latest commit to simulate a crash just before the last batch committed."""
    commits_dir = Path(checkpoint) / "stream" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def run_duckdb_query(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal as multisets, treating NaN as equal to NaN."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    actual = Counter(map(normalize, actual))
    expected = Counter(map(normalize, expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "unexpected rows, missing rows"


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
    return expected


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
