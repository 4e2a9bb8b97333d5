"""Readers for the captured topics in a data directory, and scratch space for the jobs that process them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from keyloom.analytics.topic_health import pooled
from keyloom.operators import membership, products
from keyloom.operators.records import (
    REJECT_REASON,
    ValidatedRows,
    restore_cause_seq,
    decode_text,
    find_hot_record_keys,
)
from keyloom.plans.slices import HotKeys
from keyloom.session import scratch_folder
from keyloom.sources import files
from keyloom.sources.offsets import CONSUMER_OFFSETS_SCHEMA, EARLIEST, StartPosition
from keyloom.sources.topics import FolderTopic
from keyloom.streaming.settings import JobSettings

FAMILIES = "family_log"
LEFT_TEXT = "left_text_log"
RIGHT_TEXT = "right_text_log"
OPERANDS = "operand_log"
FACTOR_A = "factor_a_log"
FACTOR_B = "factor_b_log"
UPSERTS = "upsert_log"

TEXTS = (LEFT_TEXT, RIGHT_TEXT)
FACTORS = (FACTOR_A, FACTOR_B)
JOB_INPUTS = (FAMILIES, *TEXTS, OPERANDS, *FACTORS)

OUT_KEY = "CAST(record_key AS STRING) AS out_key"
OUT_VALUE = "CAST(record_value AS STRING) AS out_value"


class Captures:
    """Reader for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a plain Parquet table."""
        return self._spark.read.parquet(self._path(name))

    def consumer_offsets(self) -> DataFrame:
        """Read the committed consumer offsets."""
        return self._spark.read.schema(CONSUMER_OFFSETS_SCHEMA).parquet(
            self._path("consumer_offsets")
        )

    def topic(self, name: str) -> FolderTopic:
        """Return a captured topic."""
        return FolderTopic(self._path(name))

    def topics(self, *names: str) -> dict[str, FolderTopic]:
        """Return the given captured topics, keyed by name."""
        return {name: self.topic(name) for name in names}

    def records(self, name: str) -> DataFrame:
        """Read a topic's raw records."""
        return self.topic(name).read(self._spark)

    def decoded(
        self,
        name: str,
        decoder: Callable[..., ValidatedRows],
        *args: object,
        **options: object,
    ) -> ValidatedRows:
        """Read and decode a topic, with parallelism scaled to its size."""
        return decoder(self.topic(name).spread(self.records(name)), *args, **options)

    def pooled_records(self, names: Sequence[str] = JOB_INPUTS) -> DataFrame:
        """Union the raw records of the given topics, tagging each with its ``source_table``."""
        return pooled({name: self.records(name) for name in names})

    def hot_keys(self, *names: str) -> HotKeys:
        """Find the hot keys in the union of the given topics."""
        return find_hot_record_keys(*map(self.records, names))

    def snapshots(self) -> DataFrame:
        """Read the valid family snapshots."""
        return self.decoded(FAMILIES, membership.decode_snapshots).accepted

    def current_sets(self) -> DataFrame:
        """Read the latest member set for each family."""
        return membership.current_sets(self.snapshots())

    def texts(self, content: str = "value_text") -> list[DataFrame]:
        """Read the valid records of the left and right text topics, selecting the key, ``seq`` and ``content``."""
        return [
            decode_text(self.records(name)).accepted.select("key_text", "seq", content)
            for name in TEXTS
        ]

    def factors(self) -> tuple[DataFrame, DataFrame]:
        """Read the valid records of the two factor topics."""
        return products.decode_valid_factors(
            *(self.topic(name).spread(self.records(name)) for name in FACTORS)
        )

    def _path(self, name: str) -> str:
        return files.join(self._data_dir, f"{name}.parquet")


class ScratchDir:
    """A new scratch directory for the outputs of one query."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark, "query")

    def path(self, name: str) -> str:
        """Return a path in the scratch directory."""
        return files.join(self._folder, name)

    def topic(self, name: str) -> FolderTopic:
        """Return a topic in the scratch directory."""
        return FolderTopic(self.path(name))

    def set_aside_rejects(self, validated: ValidatedRows) -> DataFrame:
        """Quarantine the rejected rows and return the accepted rows."""
        return self.split(validated).accepted

    def split(self, validated: ValidatedRows) -> ValidatedRows:
        """Write accepted and rejected rows to separate partitions in a single pass, then read both back."""
        df = validated.rows.withColumn("rejected", isnotnull(REJECT_REASON).cast("int"))
        output_dir = self.path("checked")
        files.write_once(df, output_dir, ["rejected"])
        return ValidatedRows(
            self._spark.read.schema(df.schema).parquet(output_dir).drop("rejected"),
            validated.input_columns,
        )

    def run_to_topic(
        self,
        start_job: Callable[..., StreamingQuery],
        *inputs: object,
        start: StartPosition = EARLIEST,
        **options: object,
    ) -> DataFrame:
        """Run a streaming job on all available data and return its output, with each source record's ``seq``."""
        output = self.topic("output")
        start_job(
            self._spark, *inputs, output, self.settings(start), **options
        ).awaitTermination()
        return restore_cause_seq(output.read_output(self._spark))

    def run_to_table(
        self,
        start_job: Callable[..., StreamingQuery],
        *inputs: object,
        **options: object,
    ) -> str:
        """Run a streaming job on all available data and return the path of its output table."""
        table_path = self.path("table")
        start_job(
            self._spark, *inputs, table_path, self.settings(), **options
        ).awaitTermination()
        return table_path

    def settings(self, start: StartPosition = EARLIEST) -> JobSettings:
        """Return job settings with a checkpoint location in the scratch directory."""
        return JobSettings(self.path("checkpoint"), start)
