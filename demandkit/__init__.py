"""Demand and inventory analytics for point-of-sale order lines, built on PySpark DataFrames.

Subpackages:

* ``functions`` -- column expressions (text parsing, money text, labels).
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, demand, rankings,
  sales mix, profit estimates, waste KPIs, baskets, features, models, forecasts).
* ``sources`` -- readers and writers (raw exports, catalog, shards, published marts).
* ``plans`` -- end-to-end jobs that read a folder of tables and run one report each.
* ``streaming`` -- incremental cleaning and daily-demand maintenance.
"""

__version__ = "0.1.0"
