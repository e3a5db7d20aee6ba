"""padron: batch and streaming preparation of a people, vehicles and belongings register on Spark.

The package reads the register's tables (Parquet, delimited Latin-1 text or JDBC), joins people to
vehicles through the belongings bridge, labels and classifies the result with built-in Spark
expressions, exports and reloads it as text, and manages the stored catalog tables it lands in.

Modules:

- ``padron.schemas``: the fixed record types of every table.
- ``padron.functions``: column expressions (labels, relative totals, numeric test, text folding).
- ``padron.sources``: readers and writers (Parquet tables, Latin-1 lines, lossless text, JDBC).
- ``padron.operators``: reusable DataFrame operators (skew-aware joins, typed views, data-quality
  checks, connected components, catalog table lifecycle).
- ``padron.plans``: the register's jobs, each a function of the session and a table folder.
- ``padron.streaming``: the same jobs kept current while belongings or source files arrive.
"""
