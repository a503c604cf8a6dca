"""cargolens: order and logistics analytics on Apache Spark.

The library turns a raw order-line export into clean typed lines and runs the
analyses a retail operations team needs on them: dashboard KPIs and roll-ups,
daily demand series and a recursive demand forecast, a late-delivery
classifier with what-if scoring, inventory sizing (order quantity, safety
stock, reorder points), a supplier scorecard, and tagging of logged assistant
questions. Every operator is a DataFrame-in, DataFrame-out function, so Spark
plans, partitions and scales the work.
"""

__version__ = "0.2.0"
