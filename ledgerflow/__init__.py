"""Banking data platform on Spark.

Raw customer, account and transaction extracts are landed (Bronze), deduplicated,
typed and quality-flagged (Silver), and modelled as a star schema (Gold). Arriving
transaction files are folded into live balances and a per-account history with
Structured Streaming. Every operator is a lazy DataFrame -> DataFrame function
built from Spark's own expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
