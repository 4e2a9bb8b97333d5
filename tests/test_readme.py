"""Tests that the README examples run as written."""

import re
from pathlib import Path

from keyloom.sources.topics import FolderTopic
from tests.support import (
    append_to_topic,
    read_topic_messages,
    record,
    rows_of,
    snapshot,
)


def test_examples(spark, tmp_path):
    topics_dir = tmp_path / "topics"
    append_to_topic(topics_dir / "families", [snapshot(1, "f", "A")])
    append_to_topic(topics_dir / "left", [record(1, "k", "long"), record(3, "k", "x")])
    append_to_topic(topics_dir / "right", [record(2, "k", "y")])
    append_to_topic(topics_dir / "operands", [record(1, "k", {"a": 1, "b": 2})])

    readme = (Path(__file__).parents[1] / "README.md").read_text()
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    namespace = {"spark": spark, "__name__": "__main__"}
    exec(re.sub('"(topics|jobs)/', rf'"{tmp_path}/\1/', code), namespace)

    assert read_topic_messages(
        spark, FolderTopic(str(topics_dir / "member-views"))
    ) == [("A", '{"id":"A","familyStates":[["A"]]}')]
    assert sorted(rows_of(namespace["pairs"].select("both"))) == [
        ("long | y",),
        ("x | y",),
    ]
    assert rows_of(namespace["records"]) == [("k", 1, 4)]
    assert read_topic_messages(spark, FolderTopic(str(topics_dir / "sums"))) == [
        ("k", '{"c":3}')
    ]
