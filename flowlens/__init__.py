"""flowlens: event-data analytics as composable Spark DataFrame operators.

Sub-packages:

* ``functions`` - Column expressions (geo grid, text, metric helpers).
* ``sources``   - decoders that turn raw lines, payloads and envelopes into typed rows.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (windows, joins, patterns,
  spatial joins, clustering, graph algorithms).
* ``plans``     - ready-made jobs ``(spark, data_dir) -> DataFrame`` over Parquet tables.
* ``streaming`` - stream sources, sinks and streaming variants of the jobs.
"""

__version__ = "0.1.0"
