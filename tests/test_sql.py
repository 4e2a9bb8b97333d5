"""Tests for SQL over topics. The malformed records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from keyloom.jobs.sql import TopicCatalog
from keyloom.queries.topics import LATEST_PRODUCTS_SQL
from keyloom.sources.topics import FolderTopic
from keyloom.streaming.settings import JobSettings
from tests.support import (
    append_to_topic,
    remove_last_commit,
    read_topic_messages,
    record,
    rows_of,
)


@pytest.fixture
def output(tmp_path):
    return FolderTopic(str(tmp_path / "output"))


@pytest.fixture
def settings(tmp_path):
    return JobSettings(str(tmp_path / "checkpoint"))


def read_reject_reasons(spark, quarantine):
    return sorted(row.reject_reason for row in quarantine.read_output(spark).collect())


def test_ranking_join_streams_one_upsert_per_change(spark, tmp_path, output, settings):
    catalog = TopicCatalog(spark)
    for side in "ab":
        topic = append_to_topic(tmp_path / side, [])
        catalog.register_table(
            f"factors_{side}", topic, f"{side} BIGINT", newest_by=["event_time", "seq"]
        )
    catalog.register_sink(
        "products",
        output,
        "account STRING, product BIGINT",
        key="account",
        primary_key=True,
    )
    events = [
        ("a", 1, 1),
        ("b", 2, 2),
        ("b", 2, -2),
        ("b", 1, 1),
        ("b", 1, -1),
        ("a", 2, 2),
    ]
    for seq, (side, key, factor) in enumerate(events):
        append_to_topic(
            tmp_path / side, [record(seq, f"key{key}", {side: factor}, 500 * seq)]
        )
        if seq == 4:
            remove_last_commit(settings.checkpoint)
        catalog.stream_into(
            "products", LATEST_PRODUCTS_SQL, settings, by_key=True
        ).awaitTermination()
    assert read_topic_messages(spark, output, "seq") == [
        ("key1", '{"product":1}'),
        ("key1", '{"product":-1}'),
        ("key2", '{"product":-4}'),
    ]


def test_key_dropped_from_result_is_deleted_and_null_key_is_quarantined(
    spark, tmp_path, output, settings
):
    catalog = TopicCatalog(spark)
    catalog.register_table(
        "sales", append_to_topic(tmp_path / "sales", []), "shop STRING, n BIGINT"
    )
    catalog.register_sink(
        "small", output, "shop STRING, n BIGINT", key="shop", primary_key=True
    )
    query = "SELECT shop, sum(n) AS n FROM sales GROUP BY shop HAVING sum(n) < 10"
    sales = [
        record(seq, "k", {"shop": shop, "n": 6})
        for seq, shop in enumerate(["x", "y", "x", None])
    ]
    for records in (sales[:2], sales[1:3]):
        append_to_topic(tmp_path / "sales", records)
        catalog.stream_into("small", query, settings).awaitTermination()
    append_to_topic(tmp_path / "sales", sales[3:])
    with pytest.raises(StreamingQueryException, match="not null"):
        catalog.stream_into(
            "small", query, replace(settings, strict=True)
        ).awaitTermination()
    catalog.stream_into("small", query, settings).awaitTermination()
    assert read_topic_messages(spark, output, "seq") == [
        ("x", '{"n":6}'),
        ("y", '{"n":6}'),
        ("x", None),
    ]
    assert rows_of(catalog.read_sink("small")) == [("y", 6)]
    assert read_reject_reasons(spark, settings.quarantine_topic) == ["null_primary_key"]


def test_no_record_is_silently_dropped_in_streaming_or_batch(
    spark, tmp_path, output, settings
):
    topic = append_to_topic(
        tmp_path / "input",
        [record(1, None, {"a": 1}), record(2, "k", "{"), record(3, "k", {"a": "x"})],
    )
    lenient_catalog = TopicCatalog(spark, quarantine=settings.quarantine_topic)
    strict_catalog = TopicCatalog(spark, strict=True)
    for catalog in (lenient_catalog, strict_catalog):
        catalog.register_table("numbers", topic, "a BIGINT")
        catalog.register_sink(
            "copy", output, "key_text STRING, a BIGINT", key="key_text"
        )
    lenient_catalog.stream_into(
        "copy", "SELECT * FROM numbers", settings
    ).awaitTermination()
    lenient_catalog.insert_into("copy", "SELECT * FROM numbers")
    with pytest.raises(PySparkException, match="Unreadable record"):
        strict_catalog.insert_into("copy", "SELECT * FROM numbers")
    assert sorted(rows_of(output.read(spark).select("seq", "record_value"))) == [
        (0, b'{"a":1}'),
        (1, b'{"a":1}'),
    ]
    assert read_reject_reasons(spark, settings.quarantine_topic) == [
        "bad_a",
        "bad_a",
        "not_object",
        "not_object",
    ]
