"""vigila: disease-surveillance analytics on Apache Spark.

Weekly case reports, population and weather go in; attack rates, statistical
risk labels, dashboard reports, map and facility lookups, and boosted-tree
risk forecasts come out.  Every operator is a function from DataFrames to a
DataFrame, so jobs compose with ``DataFrame.transform`` and let Catalyst plan
the whole job at once.
"""

__all__ = ["session", "schemas"]
