"""Detect hot keys and range-partition their rows into contiguous slices.

A window partitioned by key sends all of a key's rows to one task. Partitioning by key *and slice*
distributes a hot key across tasks, and each slice only needs a small aggregate of the preceding
slices. Other keys are not split and are shuffled once.

Hot keys and slice boundaries are chosen by sampling. This affects load balancing but never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_element_at, when

from keyloom.functions.text import quoted
from keyloom.plans.frames import checkpointed, partitioned, union_all
from keyloom.session import get_shuffle_task_count, get_rows_per_task

SLICE = "_slice"
WHOLE = -1
"""Sentinel slice number for keys that are not split. It sorts before every real slice."""

SLICE_ROWS = "spark.keyloom.sliceRows"
_DEFAULT_SLICE_ROWS = 100_000
_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 25
_GLANCE_ROWS = 500
_LAST_SLICE = 2**30


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the keys to split. An instance can be reused by all steps with the same key.

    ``n_rows`` is the estimated row count of the entire input, including keys that are not hot.
    """

    hashes: tuple[int, ...] = ()
    n_rows: int = field(default=0, compare=False)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that matches rows with a hot key. It never evaluates to null."""
        return expr(
            f"{_key_hash(keys)} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


@dataclass(frozen=True)
class Slices:
    """Rows with a :data:`SLICE` column: ``cut`` holds the hot-key rows, if any, and ``whole`` holds the rest."""

    whole: DataFrame
    cut: DataFrame | None
    keys: Sequence[str]
    hot_keys: HotKeys

    @property
    def rows(self) -> DataFrame:
        """The union of the sliced and unsliced rows."""
        return union_all([self.whole, self.cut])

    @property
    def groups(self) -> list[str]:
        """The partition columns. A constant slice column is omitted to avoid a second shuffle."""
        return [*self.keys] if self.cut is None and self.keys else [*self.keys, SLICE]

    def shuffled(self, rows: DataFrame, weight: int = 1) -> DataFrame:
        """Repartition by :attr:`groups`, sizing tasks for the estimated row count multiplied by ``weight``."""
        return partitioned(rows, self.hot_keys.n_rows * weight, *self.groups)

    def of_hot_keys(self, rows: DataFrame | None) -> DataFrame | None:
        """Filter another DataFrame to the rows with a hot key."""
        return None if rows is None else rows.filter(self.hot_keys.include(self.keys))


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which a key is worth splitting across tasks."""
    return int(spark.conf.get(SLICE_ROWS, str(_DEFAULT_SLICE_ROWS)))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``rows`` to detect keys with more rows than fit in one slice.

    For small inputs, the whole sample is checked on the driver to rule out skew without a shuffle.
    """
    spark = rows.sparkSession
    min_threshold = min(get_max_slice_rows(spark), _SAMPLES_PER_SLICE)
    fraction = min_threshold / get_max_slice_rows(spark)
    sample_df = rows.selectExpr(f"{_key_hash(keys)} AS hash").sample(
        fraction=fraction, seed=1
    )
    sample_head = sample_df.take(_GLANCE_ROWS)
    if len(sample_head) < _GLANCE_ROWS and all(
        count <= min_threshold for count in Counter(sample_head).values()
    ):
        return HotKeys(n_rows=round(len(sample_head) / fraction))

    counts_df = sample_df.groupBy("hash").count()
    # Only a limited number of keys can exceed this share of the sample, which bounds what the driver collects.
    share_sql = f"least(sum(count) / {_max_slice_count(spark)}, {round(get_rows_per_task(spark) * fraction)})"
    threshold = counts_df.selectExpr(
        f"greatest({share_sql}, sum(count) / {_MAX_SLICES}, {min_threshold})"
    ).scalar()
    flagged_df = counts_df.withColumn(
        "hot", when(col("count") > threshold, col("hash"))
    )
    hashes, n_sampled = flagged_df.selectExpr(
        "sort_array(collect_list(hot))", "coalesce(sum(count), 0)"
    ).first()
    return HotKeys(tuple(hashes), round(n_sampled / fraction))


def no_hot_keys_if_small(spark: SparkSession, n_rows: int) -> HotKeys | None:
    """Return an empty :class:`HotKeys` if the input is too small to have any, or ``None`` if detection is needed."""
    return HotKeys(n_rows=n_rows) if n_rows <= get_max_slice_rows(spark) else None


def hot_keys_from_counts(spark: SparkSession, sizes: Mapping[int, int]) -> HotKeys:
    """Select hot keys without sampling, given the row count for every key hash."""
    n_rows = sum(sizes.values())
    rows_per_slice = min(n_rows / _max_slice_count(spark), get_rows_per_task(spark))
    threshold = max(rows_per_slice, n_rows / _MAX_SLICES, get_max_slice_rows(spark))
    return HotKeys(
        tuple(sorted(key_hash for key_hash, size in sizes.items() if size > threshold)),
        n_rows,
    )


def hot_keys_for_unkeyed_rows(spark: SparkSession, n_rows: int) -> HotKeys:
    """Return the hot keys for roughly ``n_rows`` unkeyed rows, which all have key hash 0."""
    return hot_keys_from_counts(spark, {0: n_rows})


def slice_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys | None = None,
    *,
    distinct: bool = False,
    descending: bool = False,
    stored: bool = False,
) -> Slices:
    """Assign each row a slice number that is non-decreasing within its key when sorted by ``order``.

    The ``order`` columns may have any type that Spark can sort. With ``distinct``, hot-key rows are first
    deduplicated on ``keys`` and ``order``, since no slice boundary can separate duplicates.
    If ``hot_keys`` is not given, it is detected from ``rows``.

    Hot-key rows are checkpointed because they are read several times. If the input is already ``stored``
    in files or a cache, it is rescanned with column pruning instead, and ``distinct`` drops only duplicates
    that would overflow a slice. This avoids writing or shuffling the remaining columns here.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys)
    unsliced_df = rows.withColumn(SLICE, lit(WHOLE))
    if not hot_keys:
        return Slices(unsliced_df, None, keys, hot_keys)

    is_hot = hot_keys.include(keys)
    hot_df = rows.filter(is_hot)
    if not stored:
        hot_df = checkpointed(
            hot_df.dropDuplicates([*keys, *order]) if distinct else hot_df
        )
    elif distinct:
        hot_df = _drop_frequent_duplicates(hot_df, [*keys, *order])
    sliced_df = _with_slice_numbers(hot_df.withColumn("_place", _place(keys, order)))
    if descending:
        sliced_df = sliced_df.withColumn(SLICE, expr(f"{_LAST_SLICE} - {SLICE}"))
    return Slices(unsliced_df.filter(~is_hot), sliced_df, keys, hot_keys)


def _drop_frequent_duplicates(rows: DataFrame, dedupe_cols: Sequence[str]) -> DataFrame:
    hot_keys = find_hot_keys(rows, dedupe_cols)
    if not hot_keys:
        return rows
    is_hot = hot_keys.include(dedupe_cols)
    return union_all(
        [rows.filter(~is_hot), rows.filter(is_hot).dropDuplicates(list(dedupe_cols))]
    )


def _max_slice_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the maximum slice count for ``n_rows`` rows: a few per shuffle task, capped at ``_MAX_SLICES``."""
    return min(_SLICES_PER_TASK * get_shuffle_task_count(spark, n_rows), _MAX_SLICES)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"


def _place(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return a sort key that orders rows by key hash and then by ``order``, nulls first."""
    return expr(f"struct({_key_hash(keys)} AS _hash, {', '.join(map(quoted, order))})")


def _with_slice_numbers(df: DataFrame) -> DataFrame:
    """Split rows into roughly equal ranges of ``_place``, numbering each row by the boundaries at or before it."""
    spark = df.sparkSession
    n_rows = df.count()
    slice_size = max(
        get_max_slice_rows(spark), n_rows // _max_slice_count(spark, n_rows)
    )
    step = min(slice_size, _SAMPLES_PER_SLICE)
    sample_df = df.select("_place").sample(fraction=step / slice_size, seed=2)
    boundaries = sample_df.selectExpr(
        f"filter(sort_array(collect_list(_place)), (place, i) -> i > 0 AND i % {step} = 0)"
    )
    # Checkpoint the boundaries so that every task and retry sees the same values.
    boundaries = checkpointed(boundaries).scalar()

    # Binary search, unrolled into one projection per step so that Spark can apply codegen.
    sliced_df = df.withColumn(SLICE, lit(0))
    for bit in reversed(range((2 * n_rows // slice_size).bit_length())):
        probe = expr(f"{SLICE} + {2**bit}")
        reaches_boundary = try_element_at(boundaries, probe) <= col("_place")
        sliced_df = sliced_df.withColumn(
            SLICE, when(reaches_boundary, probe).otherwise(col(SLICE))
        )
    return sliced_df.drop("_place")
