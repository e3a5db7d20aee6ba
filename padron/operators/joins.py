"""Equi-joins that stay balanced when a few keys carry a large share of the rows.

A shuffled join sends every row of one key to one task, so a key holding a third of a large table
makes one task do a third of the work. ``find_hot_keys`` finds such keys with one counting
aggregation over the key columns; ``balanced_join`` then spreads each hot key's rows over several
salt buckets and repeats the other side's rows of that key once per bucket. All other keys join as
usual. Salts are plain expressions, so Spark still sees how small a side is and broadcasts it if it
can; then nothing is shuffled. The result is that of a plain join: no row is dropped or sampled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting that tunes skew handling: a task should join at most this many rows of one key.
CONF_ROWS_PER_TASK = "padron.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

# Optional column identifying each stored row (see ``row_identity``). When the large side carries
# it, salts come from it, so exact copies of one row are spread too; otherwise from the row content.
ROW_ID = "_fila"

_SALT_LEFT = "_salt_l"
_SALT_RIGHT = "_salt_r"

HotKeys = dict  # key value -> number of salt buckets (> 1)

# Keys are first counted in so many bins; only those of bins that hold enough rows are counted one by one.
BINS = 1 << 16


def hot_limit(spark: SparkSession, total_rows: int) -> int:
    """How many rows of one key a task may join: the configured number, or a quarter of a shuffle
    partition's even share if that is more. So hot keys are at most four times the partitions, however
    many rows there are."""
    rows_per_task = int(spark.conf.get(CONF_ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    return max(rows_per_task, total_rows // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def hot_keys_of_counts(counts: DataFrame, key: str, rows: str) -> HotKeys:
    """Hot keys of a table whose number of ``rows`` per ``key`` is known. ``counts`` is read twice, so
    it should be stored."""
    total = counts.agg(F.sum(rows)).first()[0] or 0
    limit = hot_limit(counts.sparkSession, total)
    return {r[0]: -(-r[1] // limit) for r in counts.where(F.col(rows) > limit).select(key, rows).collect()}


def find_hot_keys(
    df: DataFrame,
    columns: list[str],
    *,
    rows_per_task: int | None = None,
    total_rows: int | None = None,
) -> dict[str, HotKeys]:
    """For each column, the keys with more than ``rows_per_task`` rows (``hot_limit`` if not given) and
    how many buckets each needs.

    A table with no more rows than the limit has no hot key (``total_rows``, when the caller knows
    it, saves counting). Otherwise rows are counted per bin of keys first: a hot key's bin has at least
    its rows, so only keys of such bins need counts of their own, and few counts move however many
    keys there are. NULL keys are left out: they never match an equi-join.
    """
    result: dict[str, HotKeys] = {c: {} for c in columns}
    total = df.count() if total_rows is None else total_rows
    limit = rows_per_task or hot_limit(df.sparkSession, total)
    if total <= limit:
        return result
    # Columns of one type are counted together: each row gives one (column, key) pair per column.
    by_type: dict[str, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    for group in by_type.values():
        tagged = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("key")) for c in group])
            ).alias("t")
        ).select("t.col", "t.key").where(F.col("key").isNotNull())
        tagged = tagged.withColumn("bin", F.xxhash64("col", "key").bitwiseAND(BINS - 1))
        full = tagged.groupBy(F.col("bin").alias("full")).count().where(F.col("count") > limit).select("full")
        counts = tagged.join(F.broadcast(full), F.col("bin") == F.col("full"), "left_semi").groupBy("col", "key").count()
        for r in counts.where(F.col("count") > limit).collect():
            result[r["col"]][r["key"]] = -(-r["count"] // limit)
    return result


# How many rows a task gets on average where nearly distinct keys are grouped.
GROUPED_ROWS_PER_TASK = 500_000


def in_bounded_tasks(
    rows: DataFrame, key: str, hot: HotKeys | None, total_rows: int, work: Callable[[DataFrame, HotKeys], DataFrame]
) -> DataFrame:
    """``work`` on ``rows`` that are shuffled by ``key``, for joins on it and groups by it and more columns.

    Grouping nearly distinct keys takes memory for every row of a task. Spark sizes tasks by compressed
    bytes and cores, so they grow with the table; here their number grows instead. ``work`` gets rows and
    their hot keys. Rows of hot keys are worked on apart and not shuffled before, so that copies are
    combined first; no group may span several keys.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total_rows // GROUPED_ROWS_PER_TASK))
    if not hot:
        return work(rows.repartition(tasks, key), {})
    is_hot = F.coalesce(F.col(key).isin(list(hot)), F.lit(False))
    return work(rows.where(~is_hot).repartition(tasks, key), {}).unionAll(work(rows.where(is_hot), hot))


def row_identity(df: DataFrame) -> DataFrame:
    """``df`` read from files, with ``ROW_ID``: a hash of each row's file and position in it.

    It depends only on where the row is stored, so it is the same when a task is retried, and it
    spreads exact copies of a row. Sixteen bits are enough for that, and cost little in a shuffle.
    """
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return df.withColumn(ROW_ID, F.shiftrightunsigned(place, 48))


def keep_row_identity(df: DataFrame, *columns: str) -> list[str]:
    """``columns`` plus ``ROW_ID`` when ``df`` carries it, for selections before a balanced join."""
    return [*columns, ROW_ID] if ROW_ID in df.columns else list(columns)


def _buckets(key: Column, hot: HotKeys) -> Column:
    """The number of salt buckets of a key, rounded up to a power of two, so that a few set lookups
    tell it; 1 for keys that are not hot."""
    keys_by_size: dict[int, list] = {}
    for value, n in hot.items():
        keys_by_size.setdefault(1 << (n - 1).bit_length(), []).append(value)
    return F.coalesce(*[F.when(key.isin(values), n) for n, values in keys_by_size.items()], F.lit(1))


def balanced_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key = small_key`` with hot keys of ``big`` salted.

    ``how`` is inner, left, left_semi or left_anti; ``big`` is always the preserved side. Each hot
    key's ``big`` rows get a salt in [0, buckets) from a hash of the row (of its ``ROW_ID`` when
    present); ``small`` rows of that key are repeated once per salt, so every ``big`` row meets
    exactly the ``small`` rows it would have met without salting. Rows with a NULL key match nothing
    but may stay, so each gets a salt of its own. Key column names must differ between the sides.
    """
    if not hot and how in ("inner", "left_semi"):
        return big.join(small, big[big_key] == small[small_key], how)
    if ROW_ID in big.columns:
        hashable = [F.col(ROW_ID)]
    else:
        hashable = [F.col(f"`{c}`") for c, t in big.dtypes if not t.startswith("map")]
    left, right = F.col(f"`{big_key}`"), F.col(f"`{small_key}`")
    row = F.xxhash64(*hashable)
    salted_big = big.withColumn(_SALT_LEFT, F.when(left.isNull(), row).otherwise(F.pmod(row, _buckets(left, hot or {}))))
    if hot:
        salts = F.explode(F.sequence(F.lit(0).cast("bigint"), (_buckets(right, hot) - 1).cast("bigint")))
    else:
        # Zero, computed from the key, or Spark would take it out of the join's keys.
        salts = F.xxhash64(right).bitwiseAND(0)
    salted_small = small.withColumn(_SALT_RIGHT, salts)
    condition = (salted_big[big_key] == salted_small[small_key]) & (
        salted_big[_SALT_LEFT] == salted_small[_SALT_RIGHT]
    )
    return salted_big.join(salted_small, condition, how).drop(_SALT_LEFT, _SALT_RIGHT)
