"""voltarc: staging and archiving of power-plant signal telemetry on Spark.

The package turns daily readings of analog and discrete signals into typed
staging tables (event, state and page index per subsystem and load day) and
loads their de-duplicated union into a compressed, month-partitioned Parquet
archive with safe reruns, multi-day backfills and resumable runs.

Layers:

* ``functions`` - column expressions (time conversion, code padding, type
  narrowing, seeded values, CSV field parsing).
* ``operators`` - DataFrame -> DataFrame steps (signal selection, grids,
  staging derivations, the de-duplicating merge, reports).
* ``sources`` - readers and writers (catalog, staged days, JDBC, CSV files,
  staging and archive sinks).
* ``plans`` - end-to-end jobs that combine the above over a folder of tables.
* ``streaming`` - Structured Streaming versions of the archive load, the load
  counts and the CSV quarantine.
"""

__all__ = ["schemas", "profiles"]
