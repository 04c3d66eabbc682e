"""starmart: a retail sales warehouse built on Spark DataFrames.

The package turns landed order lines into a star schema (customers, products,
stores, calendar days and sales), generates reproducible stand-in warehouses,
loads tables into Parquet folders or JDBC databases, and answers sales,
inventory and data-quality reports.  Every job is a function from DataFrames
(or a warehouse folder) to a lazy DataFrame made of built-in Spark
expressions, so Catalyst plans it and the caller chooses the action.

Layout:

* ``sources``   - landed order lines, order CSV folders, JDBC tables.
* ``functions`` - column expressions: null tokens, date parsing, calendar
  parts, seeded draws and stand-in attributes.
* ``operators`` - reusable table operators: first row by source order,
  top-k per group, distributed row numbering, connected components,
  frequent itemsets.
* ``plans``     - the jobs: reports, audits, inventory, builders, loads,
  generators and analytics.
* ``streaming`` - Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
