"""demandkit: Spark jobs for retail spend prediction and vehicle-trip demand analysis.

Two workloads share one library:

* purchases -- profile labelled purchase rows, encode customer attributes, add
  per-customer and per-product mean spend, and train, evaluate and apply an
  ensemble of three gradient-boosted tree regressors that predicts spend;
* trips -- load trip feeds of differing layouts, normalise their dates and
  clock times, attach zones and places through joins, draw reproducible
  samples, combine the feeds into one table and report demand by day, hour,
  weekday, month, place and zone.

Every job is a function from DataFrames (or a data folder) to a DataFrame, so
Catalyst plans the whole chain and nothing passes through the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
