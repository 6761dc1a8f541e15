"""Skein: catalogue, text and topic-record jobs expressed as Spark DataFrame plans.

Subpackages:

* ``functions``  - Column-level building blocks (token splitting, strict integer
  parsing, byte decoding) that stay inside Spark's generated code.
* ``sources``    - table, text, CSV and Parquet readers and writers, and the
  append-only topic and position stores kept as Parquet directories.
* ``operators``  - DataFrame-to-DataFrame transformations: parsing, counting,
  tokenising, consuming and publishing records, reader-group positions.
* ``streaming``  - Structured Streaming runners over the topic store.
* ``plans``      - whole jobs that take ``(spark, root)`` where ``root`` is a
  folder holding the input tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
