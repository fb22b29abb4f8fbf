"""shoplens: e-commerce customer and sales analytics on Spark DataFrames.

The package is organised by role:

* ``shoplens.sources``   - declared schemas, readers, writers and the cleaning
  rules that turn raw store exports into valid events, orders and lines.
* ``shoplens.functions`` - small reusable Column expressions (periods, text
  normalisation, safe ratios) and calendar DataFrames.
* ``shoplens.operators`` - analyses as plain DataFrame-in / DataFrame-out
  functions: behaviour, retention, sales, promotions, orders, customers,
  baskets, approximate and predictive metrics, data quality.
* ``shoplens.plans``     - jobs that read a store's tables from a folder and run
  an analysis with its standard parameters, plus table-maintenance jobs that
  write partitioned outputs and resume after a failure.
* ``shoplens.streaming`` - Structured Streaming versions of the ingest and
  sessionisation jobs.
"""

__version__ = "0.1.0"
