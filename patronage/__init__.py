"""Customer analytics on Spark: who buys, how often, how much, who stays and what an offer is worth.

The library turns raw invoice lines, subscriber extracts and campaign tables into
recency-frequency-revenue segments, lifetime-value tiers, next-purchase windows,
churn profiles and scores, and offer uplift. Every job is a Spark DataFrame plan or
an MLlib pipeline; only small fitted summaries (cluster cuts, vocabularies, model
parameters) ever reach the driver.
"""

__version__ = "0.2.0"
