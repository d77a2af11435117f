"""Constants of the pricing model, gathered in one frozen object.

Every time-dependent operator takes the configuration instead of reading the
wall clock, so a run is reproducible and the as-of date is a literal that
Catalyst folds into the plan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

AUTOMATIC = "自动"
MANUAL = "手动"
GEARBOXES = (AUTOMATIC, MANUAL)

RETAIL = "personal"
WHOLESALE = "sell"

# Sales channels in output order, with their price factor relative to the
# dealer retail price for popularity A, B and C.  "sell" and "lowest" depend
# on the dealer margin r and are expressed as (base, offset) pairs below.
CHANNELS = ("sell", "buy", "release", "private", "lowest", "cpo", "replace",
            "auction", "avg-buy", "avg-sell")

# Price factors relative to the dealer retail price ("buy" is 0.95 of the
# suggested asking price) for channels a fixed step from "buy", per
# popularity class A, B, C.  Written as sums, as a rounded constant may move a
# price on a whole yuan.
CHANNEL_FACTORS = {
    "private": (0.95 - 0.027, 0.95 - 0.031, 0.95 - 0.02),
    "cpo": (0.95 + 0.01, 0.95 + 0.01, 0.95 + 0.01),
    "replace": (0.95 - 0.12, 0.95 - 0.14, 0.95 - 0.16),
    "auction": (0.95 - 0.08, 0.95 - 0.1, 0.95 - 0.12),
    "avg-buy": (0.95 - 0.006, 0.95 - 0.007, 0.95 - 0.003),
    "avg-sell": (0.95 - 0.09, 0.95 - 0.1, 0.95 - 0.11),
}
# Offset subtracted from the margin-based dealer price for "lowest", per class.
LOWEST_OFFSETS = (0.02, 0.025, 0.03)

GRADES = ("excellent", "good", "fair", "bad")
# Condition-grade multipliers (excellent, good, fair, bad), one row per
# default grade; the default grade is picked from the car's age.
GRADE_MULTIPLIERS = {
    "excellent": (1.0, 0.961, 0.913, 0.855),
    "good": (1.04, 1.0, 0.95, 0.89),
    "fair": (1.094, 1.052, 1.0, 0.936),
    "bad": (1.168, 1.123, 1.067, 1.0),
}
# Age thresholds (inclusive upper bounds) for the default grade.
GRADE_AGE_LIMITS = (("excellent", 2), ("good", 8), ("fair", 11))

# Condition words on deals and the grade they name.
CONDITION_WORDS = {"优秀": "excellent", "较好": "good", "一般": "fair"}

# Accuracy tolerance in yuan: (inclusive upper price bound, tolerance).
# Prices above the last bound use a relative tolerance.
TOLERANCE_TIERS = (
    (5000, 1000), (20000, 2000), (30000, 3000), (40000, 4000),
    (100000, 5000), (150000, 7500), (200000, 10000), (300000, 15000),
    (400000, 20000), (600000, 30000), (800000, 40000), (1000000, 50000),
)
TOLERANCE_ABOVE = 0.05

# Price bands in yuan: (label, inclusive upper bound); the last has no bound.
PRICE_BANDS = (
    ("0-5万", 50000), ("5-10万", 100000), ("10-20万", 200000),
    ("20-30万", 300000), ("30-50万", 500000), ("50万以上", None),
)


@dataclass(frozen=True)
class PricingConfig:
    """Parameters of a pricing run.  All have the production defaults."""

    as_of: _dt.date = _dt.date(2019, 7, 1)
    popularity: str = "A"
    # listing cleaning
    min_named_listings: int = 5
    z_max: float = 1.5
    # trim-delta filter
    max_price_bn_div: float = 100.0
    # registration-lag premium per year, by gearbox
    lag_k_automatic: float = 0.055
    lag_k_manual: float = 0.08
    # yearly lag premium in the prices of dealer deals
    lag_k_deals: float = 0.028
    # mileage term of a valuation: k * mile_per_month + b
    mileage_k: float = -0.1931
    mileage_b: float = 0.0263
    min_months: int = 6
    max_age_years: int = 20
    # dealer margin curve: max(floor, c * p ** k), p in wan
    margin_c: float = 0.34
    margin_k: float = -0.6
    margin_floor: float = 0.101
    buy_share: float = 0.95
    # region intercept scale (fitted in wan, applied to yuan by default)
    intercept_scale: float = 1.0
    # wholesale screening
    screen_abs: float = 0.5
    screen_rel: float = 0.15
    # wholesale-to-retail inversion
    retail_step: float = 0.03
    retail_steps: int = 10000
    # appraisals are quoted at the dealer's buy price
    appraisal_divisor: float = 0.95
    drift_threshold: float = 0.05
    region_price_cap: float = 100.0
    channels: tuple = field(default=CHANNELS)

    @property
    def year(self) -> int:
        return self.as_of.year

    @property
    def month(self) -> int:
        return self.as_of.month


DEFAULT_CONFIG = PricingConfig()
