"""How text filters overlap, and what each of them removes in any order.

Every document is reduced to a mask of the filters that it fails.  The masks
are counted once, and all orders of the filters follow from these counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.tries import mark_later_copies
from pricebook.sources import materialize

#: Too few words, too few different words, too many capitals, signs of code or tables, later copies.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
_SIGNS = b"#$%&*|"
_CAPITALS = bytes(range(65, 91))
_FOLLOWING = bytes(range(128, 192))


def failed_filters(text: bytes) -> int:
    """Mask of the filters A to D that a text fails; A is the lowest bit."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    code_points = len(text.translate(None, _FOLLOWING))
    fails = (len(words) < LEAST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
             100 * capitals > MOST_CAPITALS * code_points, len(text.translate(None, _SIGNS)) < len(text))
    return sum(fail << k for k, fail in enumerate(fails))


def filter_orders(spark: SparkSession) -> DataFrame:
    """One row per order of the filters and step, with the bits of its filter and of those before it."""
    rows = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(f) for f in order]
        rows += [("".join(order), k + 1, bits[k], sum(bits[:k])) for k in range(len(order))]
    return spark.createDataFrame(rows, "filter_order string, step int, own int, earlier int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents for each language and mask of failed filters."""
    marked = mark_later_copies(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), failed_filters)
    marks = labels.filter("quality = 1 OR toxic = 1").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    failed = F.col("value") + F.when(F.col("later_copy"), 1 << FILTERS.index("E")).otherwise(0)
    return marked.join(marks, "doc_id", "left").groupBy("part", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each language.

    Returns part (the language, empty for none), filter_order, step and counts
    of documents after or at that step: kept, removed, redundant (fail its
    filter but went before), unique_fails (fail this filter only), good_lost
    and toxic_lost (removed and labelled so), and shapley (removed by this
    filter, summed over all orders).  Null texts count as empty ones; a
    document with several labels has all their marks.  Every language has a row
    for every step; an empty table gives none.
    """
    counts = materialize(failure_counts(docs, labels), "filter_failures")
    own, earlier = (F.col("failed").bitwiseAND(F.col(c)) for c in ("own", "earlier"))
    now = (own != 0) & (earlier == 0)

    def total(column: str, where) -> F.Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    first = F.expr(f"n * ({factorial(len(FILTERS))} div greatest(bit_count(failed), 1))")
    return counts.crossJoin(F.broadcast(filter_orders(docs.sparkSession))).groupBy("part", "filter_order", "step").agg(
        total("n", (own == 0) & (earlier == 0)).alias("kept"), total("n", now).alias("removed"),
        total("n", (own != 0) & (earlier != 0)).alias("redundant"),
        total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", now).alias("good_lost"), total("toxic", now).alias("toxic_lost"),
        F.sum(F.when(own != 0, first).otherwise(0)).alias("shapley"))
