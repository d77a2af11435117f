"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it is
evaluated in the JVM inside whole-stage code generation; nothing runs in
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.config import (
    AUTOMATIC,
    CHANNEL_FACTORS,
    CONDITION_WORDS,
    GRADE_AGE_LIMITS,
    GRADE_MULTIPLIERS,
    GRADES,
    LOWEST_OFFSETS,
    PRICE_BANDS,
    TOLERANCE_ABOVE,
    TOLERANCE_TIERS,
    PricingConfig,
)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round2(x) -> Column:
    """Half-up rounding to cents of a wan price.

    ``floor(x * 100 + 0.5 + 1e-6) / 100`` gives the same answer in every
    engine, unlike ``round`` whose tie handling differs between engines.
    """
    return F.floor(_c(x) * 100 + 0.5 + 1e-6) / 100


def round3(x) -> Column:
    """Half-up rounding to three places, as ``round2``."""
    return F.floor(_c(x) * 1000 + 0.5 + 1e-6) / 1000


def is_number(x) -> Column:
    """True when a double is neither null nor NaN."""
    c = _c(x)
    return c.isNotNull() & ~F.isnan(c)


def used_years(online_year, cfg: PricingConfig) -> Column:
    """Age of a model year at the as-of date, never negative."""
    return F.greatest(F.lit(cfg.year) - _c(online_year), F.lit(0)).cast("int")


def lag_k(control, cfg: PricingConfig) -> Column:
    """Registration-lag premium per year: automatics hold value better."""
    return F.when(_c(control) == AUTOMATIC, F.lit(cfg.lag_k_automatic)).otherwise(
        F.lit(cfg.lag_k_manual))


def margin(price_wan, cfg: PricingConfig) -> Column:
    """Dealer margin at a retail price in wan: max(floor, c * p ** k)."""
    return F.greatest(F.lit(cfg.margin_floor),
                      F.lit(cfg.margin_c) * F.pow(_c(price_wan), F.lit(cfg.margin_k)))


def with_wholesale_to_retail(df: DataFrame, s: str, out: str, cfg: PricingConfig) -> DataFrame:
    """Add ``out``: the smallest retail price ``s + step * i`` whose dealer net covers ``s``.

    The test ``buy * (1 - margin(buy)) >= s`` turns true once and stays true
    as ``i`` grows when ``s > 0``, so a bisection over ``i`` finds the same
    step as a linear scan of up to 10,000 steps, in 14 iterations.  Each
    iteration is one projection of plain columns, so the whole search is
    compiled by whole-stage code generation.  Null when no step up to the
    limit works or when ``s <= 0``.

    Aggregate or write the result before filtering on it: a filter on
    ``out`` pushed below the projections would substitute them into itself.
    """
    sc = F.col(s)
    step = F.lit(cfg.retail_step)
    n = cfg.retail_steps
    lo, hi = F.col("_lo"), F.col("_hi")
    df = df.withColumns({"_lo": F.lit(0), "_hi": F.lit(n)})
    for _ in range(max(1, n.bit_length())):
        mid = F.floor((lo + hi) / 2).cast("int")
        buy = sc + step * mid
        found = buy * (F.lit(1.0) - margin(buy, cfg)) >= sc
        done = lo >= hi
        df = df.withColumns({
            "_lo": F.when(done | found, lo).otherwise(mid + 1),
            "_hi": F.when(done, hi).when(found, mid).otherwise(hi),
        })
    return df.withColumn(out, F.when((sc > 0) & (lo < n), sc + step * lo)).drop("_lo", "_hi")


def tolerance(price_yuan) -> Column:
    """Accuracy tolerance in yuan for an actual deal price."""
    p = _c(price_yuan)
    expr = F.when(p <= 0, F.lit(0.0))
    for bound, tol in TOLERANCE_TIERS:
        expr = expr.when(p <= bound, F.lit(float(tol)))
    return expr.otherwise(p * TOLERANCE_ABOVE)


def price_band(price_yuan) -> Column:
    """Price band label of a yuan price; null for negative prices."""
    p = _c(price_yuan)
    expr = F.when(p < 0, F.lit(None).cast("string"))
    for label, bound in PRICE_BANDS:
        expr = expr.when(p <= bound, F.lit(label)) if bound is not None else expr.otherwise(F.lit(label))
    return expr


def default_grade(age) -> Column:
    """Condition grade expected for a car of the given age in years."""
    a = _c(age)
    expr = None
    for grade, limit in GRADE_AGE_LIMITS:
        expr = F.when(a <= limit, F.lit(grade)) if expr is None else expr.when(a <= limit, F.lit(grade))
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("bad")))


def grade_multiplier(default, grade: str) -> Column:
    """Multiplier from the default grade's row to the column of ``grade``."""
    d = _c(default)
    j = GRADES.index(grade)
    expr = None
    for row, values in GRADE_MULTIPLIERS.items():
        expr = F.when(d == row, F.lit(values[j])) if expr is None else expr.when(d == row, F.lit(values[j]))
    return expr


def good_row_coefficient(grade) -> Column:
    """The "good" row of the grade table, used to restate a deal price."""
    g = _c(grade)
    values = GRADE_MULTIPLIERS["good"]
    expr = None
    for name, v in zip(GRADES, values):
        expr = F.when(g == name, F.lit(v)) if expr is None else expr.when(g == name, F.lit(v))
    return expr


def condition_grade(word) -> Column:
    """Map a condition word on a deal to its grade; anything else is null."""
    w = _c(word)
    expr = None
    for k, v in CONDITION_WORDS.items():
        expr = F.when(w == k, F.lit(v)) if expr is None else expr.when(w == k, F.lit(v))
    return expr


def channel_factors(margin_col, popularity: str | Column = "A") -> list[tuple[str, Column]]:
    """(intent, factor) pairs: each channel price is ``value / 0.95 * factor``.

    ``popularity`` is the class A, B or C of all rows, or a column with it.
    """
    def of_class(values: tuple) -> Column:
        if isinstance(popularity, str):
            return F.lit(values["ABC".index(popularity)])
        return F.when(popularity == "B", values[1]).when(popularity == "C", values[2]).otherwise(values[0])

    sell = F.lit(0.95) * (F.lit(1.0) - margin_col)
    out = [("sell", sell), ("buy", F.lit(0.95)), ("release", F.lit(1.0)),
           ("private", of_class(CHANNEL_FACTORS["private"])), ("lowest", sell - of_class(LOWEST_OFFSETS))]
    for name in ("cpo", "replace", "auction", "avg-buy", "avg-sell"):
        out.append((name, of_class(CHANNEL_FACTORS[name])))
    return out


def emission_standard(raw) -> Column:
    """Normalise emission-standard text to its first character plus a digit.

    Roman numerals are tested longest-first where they overlap, in the order
    vii, vi, iv, v, iii, ii, i, ignoring case; with none found the first two
    characters are kept.  Null, empty and ``-`` give null.
    """
    v = F.trim(_c(raw))
    low = F.lower(v)
    # Roman numerals tested in this order, with the digit each stands for.
    numerals = (("vii", "7"), ("vi", "6"), ("iv", "4"), ("v", "5"),
                ("iii", "3"), ("ii", "2"), ("i", "1"))
    digit = None
    for text, d in numerals:
        cond = F.instr(low, text) > 0
        digit = F.when(cond, F.lit(d)) if digit is None else digit.when(cond, F.lit(d))
    first = F.substring(v, 1, 1)
    return (F.when(v.isNull() | (v == "") | (v == "-"), F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.concat(first, digit), F.substring(v, 1, 2))))


def lowest_row(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole row with the smallest ``order`` tuple per group of ``keys``.

    Written as a ``min`` over a struct: Spark sorts its input within each task
    and reduces it before the shuffle, so a group costs one row per task,
    however large it is.  Ties are broken by the trailing order columns.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in order + rest])
            .select(*df.columns))
