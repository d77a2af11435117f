"""pricebook: used-vehicle pricing on Spark.

Cleans marketplace listings, fits trim, region, registration-lag and mileage
adjustments, builds and refreshes a versioned price book, values whole tables
of valuation requests across sales channels and condition grades, and reports
accuracy against real deals. Every operator is a plain DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans and distributes
the work.
"""

from pricebook.config import PricingConfig, DEFAULT_CONFIG

__all__ = ["PricingConfig", "DEFAULT_CONFIG"]
