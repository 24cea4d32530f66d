"""dialtone: telecom churn, call-transcript and endpoint-audit analytics on Spark.

Every operator is a function from DataFrames (and plain arguments) to a lazy
DataFrame built from Spark's own expressions, so Catalyst plans the whole
query and nothing passes through the driver.

Sub-packages:

- ``functions``: column expressions (business keys,
  the churn risk rule, result-document parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (generators,
  gap-free numbering, reports, ingestion steps, the endpoint policy).
- ``sources``: readers for tables, file listings and documents, and the
  table sinks (create, replace, append with schema widening, views).
- ``plans``: ready-made queries over a folder of Parquet tables, and the
  three whole jobs (dataset build, transcript ingestion, endpoint audit).
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
