"""quayside: turn delimited landing extracts into clean, partitioned Parquet tables with Spark.

The package is organised by role:

* ``sources``    - readers for extract files, raw extract lines, file listings and stored tables
* ``functions``  - column expressions (ordering key, lineage, strict casts, cleaning, recodes)
* ``operators``  - DataFrame-to-DataFrame steps: filters, quality checks, merges, schema gates, sinks
* ``plans``      - end-to-end jobs composed from the operators, driven by dataset specs
* ``streaming``  - Structured Streaming ingest of files as they land
* ``datasets``   - declarative dataset specs (JSON) for the feeds shipped with the library
"""

__version__ = "0.1.0"
