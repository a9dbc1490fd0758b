"""clvforge: customer lifetime value analytics on Apache Spark.

Every analysis is a function from Spark DataFrames to a Spark DataFrame, built
from Spark's own relational operators so that Catalyst plans it and the work
spreads over the cluster.  Subpackages:

* ``sources``   -- explicit input schemas, readers and writers.
* ``functions`` -- column expressions: exact money rounding, text standardization.
* ``operators`` -- reusable table operators: cleaning, the customer profile,
  distributed ranking and running totals.
* ``plans``     -- the analyses themselves (value, RFM, churn, breakdowns, ...).
* ``streaming`` -- Structured Streaming ingestion and incremental analyses.
* ``jobs``      -- one ``(spark, data_dir)`` entry point per analysis.
"""

__version__ = "0.1.0"
