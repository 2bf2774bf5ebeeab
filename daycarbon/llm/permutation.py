"""A keyed pseudo-random permutation of row numbers as Spark column expressions.

The permutation is a Feistel network over pairs (left, right) with `left` below `a` and `right` below
`b`, where `a * b` is the smallest such product that covers the rows. A number that lands past the last
row is permuted again ("cycle walking") until it is inside, so the result is a permutation of exactly
the row numbers. Fewer than `a` numbers lie outside, about one in the square root of the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
#: Repeats of the permutation at most. With up to `WALKS` numbers outside the range the walk always
#: ends; with more, the chance that any row needs another repeat is below 1e-15.
WALKS = 16


def _rounds(value: Column, a: int, b: int, key: int) -> Column:
    left, right = F.floor(value / F.lit(b)).cast("bigint"), value % b
    left = F.expr("0L") + left
    for k in range(0, ROUNDS, 2):
        left = (left + F.pmod(F.xxhash64(right, F.lit(key), F.lit(k)), F.lit(a))) % a
        right = (right + F.pmod(F.xxhash64(left, F.lit(key), F.lit(k + 1)), F.lit(b))) % b
    return left * b + right


def permuted(value: Column, rows: int, key: int) -> Column:
    """The place of row number `value` (0 to `rows` - 1) in the order that `key` stands for."""
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    b = -(-max(rows, 1) // a)
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), _rounds(value, a, b, key),
                       lambda at, _: F.when(at < rows, at).otherwise(_rounds(at, a, b, key)))


def row_numbers(df: DataFrame, order: list[str], name: str = "row") -> DataFrame:
    """Number all rows from 0 without gaps, the same way in each run, with no global sort.

    Rows are dealt to buckets by a hash of the `order` columns and numbered inside each bucket; the
    sizes of the buckets before it are added. Rows equal in all `order` columns are interchangeable.
    """
    from pyspark.sql import Window

    buckets = max(1, math.ceil(df.count() / ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    # One row per bucket: a running sum over these is small at any scale of the rows.
    before = dealt.groupBy("_bucket").agg(F.count("*").alias("_rows")) \
        .withColumn("_before", F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")) \
        .select("_bucket", "_before")
    numbered = dealt.withColumn("_place", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return numbered.join(before, "_bucket") \
        .withColumn(name, F.col("_before") + F.col("_place") - 1).drop("_bucket", "_before", "_place")


ROWS_PER_BUCKET = 20_000
