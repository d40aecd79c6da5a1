"""depotflow: warehouse-accounting ETL on Spark.

The library rebuilds a retailer's batch warehouse jobs as lazy Spark plans:

* a branch dimension flattened from a territory hierarchy (``plans.dim_branch``),
* a defective-stock report with each item's intake and latest defect
  documents (``plans.defective_stock``),
* a supplier fact that enriches the report through a batched, throttled
  lookup service (``plans.supplier_fact``),
* table transfer between databases, staged CSV and Parquet by append, full
  refresh or period replacement (``sources``).

Transforms are ``DataFrame -> DataFrame`` functions with no I/O; jobs in
``plans`` add reading, staging, validation and publishing.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
