"""chunkwise: table ingest, exact splitting and seeded generation on Spark.

The library cuts any table into consecutive, repeatable chunks of planned
sizes, converts landed CSV extracts to Parquet, generates seeded synthetic
user tables and checks data against declared schemas. Every function takes and
returns DataFrames (or paths) and leaves planning to Catalyst.

Subpackages:

- ``sources``: CSV file parsing, Parquet and CSV writers, dataset copies.
- ``functions``: column expressions (seeded draws, money rounding, labels).
- ``operators``: exact positions, duplicate handling, set differences,
  profiles and schema checks.
- ``plans``: split plans, the split itself, generators and staged pipelines.
- ``streaming``: incremental ingest of newly landed CSV files.
- ``jobs``: ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
