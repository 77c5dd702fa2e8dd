"""starloader: load a film-rental operational database into a star schema with Spark.

The package turns source extracts (Parquet snapshots, landed gzip CSV files or a JDBC
database) into a typed raw layer, a keyed stage layer, two type-2 slowly changing
dimensions and two insert-only fact tables, and reports over the result.

Layout:

- ``functions``: column expressions (change predicates, strict type conversion, dates).
- ``operators``: table-agnostic DataFrame operators (dedupe, key sequences, SCD2,
  fact appends, skew-safe ordering, graph algorithms, sketches).
- ``sources``: readers and writers (Parquet extracts, landed CSV records, CSV files, JDBC).
- ``plans``: the film-rental jobs assembled from the operators.
- ``streaming``: Structured Streaming versions of the delivery-driven jobs.
"""

__version__ = "0.1.0"
