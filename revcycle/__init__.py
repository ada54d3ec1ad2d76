"""Healthcare revenue-cycle analytics on Apache Spark.

Loads two hospitals' EMR extracts, payer claim files and medical code sets,
conforms them to one model, flags bad rows, keeps Type 2 change history,
publishes a star schema and computes financial reports, all as DataFrame
operations that Catalyst plans and executes.

Subpackages:

* ``functions``  column-level helpers (date parsing, keys, money, JSON, NPI checks)
* ``operators``  DataFrame-to-DataFrame building blocks (conforming, quality flags,
  Type 2 history, ranking)
* ``sources``    scans, sinks, the versioned table layout, ingestion and code-set extraction
* ``plans``      the silver, gold and report jobs built from the operators
* ``streaming``  Structured Streaming jobs over landed claim files and transaction extracts
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
