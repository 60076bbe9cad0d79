"""Global ordering without a single-task window.

``with_row_position`` numbers rows 0..n-1 in a total order: the table is
range-partitioned on the sort keys (sampled boundaries, so every partition
holds a similar share), sorted within partitions, tagged with the partition
and in-partition position, and checkpointed so the numbering survives
recomputation. Only one count per partition reaches the driver.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.hashing import split_hash
from churnkit.session import reliable_checkpoint

_ROWID = "__rowid"
_PART_BITS = 33


def with_row_position(df: DataFrame, order_cols, position_col="position",
                      num_partitions=None):
    """Add ``position``: the 0-based rank of each row under ``order_cols``.

    Rows that tie on every order column get distinct, adjacent positions.
    Returns (DataFrame, row_count).
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn(_ROWID, F.monotonically_increasing_id()))
    ordered = reliable_checkpoint(ordered)
    part = F.shiftright(F.col(_ROWID), _PART_BITS)
    counts = dict((r[0], r[1]) for r in
                  ordered.groupBy(part.alias("p")).count().collect())
    total = sum(counts.values())
    if not counts:
        return ordered.drop(_ROWID).withColumn(position_col, F.lit(None).cast("bigint")), 0
    offsets, running = [], 0
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                             (part + 1).cast("int"))
    in_part = F.col(_ROWID).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    out = ordered.withColumn(position_col, offset_of + in_part).drop(_ROWID)
    return out, total


def row_number(df: DataFrame, order_cols, name="Row_Number") -> DataFrame:
    """Number every row 0..n-1 in ``order_cols`` order (ties are interchangeable)."""
    out, _ = with_row_position(df, order_cols, name)
    return out


def test_row_count(n: int, test_fraction=0.2) -> int:
    """ceil(test_fraction * n), computed exactly."""
    frac = Fraction(test_fraction).limit_denominator(10_000)
    return -((-n * frac.numerator) // frac.denominator)


def train_test_split(df: DataFrame, key="CustomerId", seed=42, test_fraction=0.2,
                     hash_col="h", split_col="split") -> DataFrame:
    """Seeded hash split: rows ordered by (MD5-derived hash, key); the first
    ceil(test_fraction * n) are ``test`` and the rest ``train``.

    Only hashes and keys are put in order, to find the last test row; every row
    then tells its side from its own key. The split depends only on the keys,
    never on partitioning, row order or the label. Rows with equal keys share a side.
    """
    hashed = df.withColumn(hash_col, split_hash(key, seed))
    pos, n = with_row_position(hashed.select(hash_col, key), [hash_col, key], "__pos")
    last = pos.filter(F.col("__pos") == test_row_count(n, test_fraction) - 1).select(hash_col, key).first()
    if last is None:
        return hashed.withColumn(split_col, F.lit("train"))
    ends = F.struct(*[F.lit(v).cast(df_type).alias(c) for v, c, df_type in zip(
        last, (hash_col, key), (pos.schema[hash_col].dataType, pos.schema[key].dataType))])
    return hashed.withColumn(split_col, F.when(F.struct(hash_col, key) <= ends, "test").otherwise("train"))


def earliest_delivery(df: DataFrame, key="RequestId", time_col="LoadedAt") -> DataFrame:
    """One row per key: the delivery with the smallest ``time_col``.

    Repeated deliveries that tie are copies, so any of them is the answer.
    Uses a grouped ``min_by`` (partial aggregation before the shuffle).
    """
    cols = df.columns
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(time_col)).alias("__r"))
    return picked.select("__r.*")


def first_rows(df: DataFrame, n: int, order_cols) -> DataFrame:
    """The ``n`` smallest rows by ``order_cols`` (a top-n, not a full sort)."""
    return df.orderBy(*order_cols).limit(n)
