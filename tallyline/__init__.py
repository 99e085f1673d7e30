"""tallyline: order and affiliate analytics for an online seller, on Spark.

It turns overlapping raw exports (orders, affiliate settlements, commission disputes) into
typed, versioned tables, nets commissions against claw-backs, corrects place names, attaches
coupon, promoter, city and product data, and publishes an analysis-ready order mart with
reports on anything left unmapped.
"""

__version__ = "0.1.0"
