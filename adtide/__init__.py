"""adtide: advertising-report ingestion, conformance and warehouse refresh on Spark.

The package turns landed vendor exports (mailed CSV and ZIP reports, fetched DV
documents, paged Ads result rows, Social insight rows) and row-level delivery
events into typed warehouse tables and rollups.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
work is planned by Catalyst and runs on the executors.

Layout:

* ``sources``   - readers for landed tables and exports
* ``functions`` - column-level helpers (strict casts, decoders, keys)
* ``operators`` - DataFrame operators grouped by domain
* ``sinks``     - catalog writes, staged table refreshes, ledgers, CSV export
* ``plans``     - the jobs: operator chains over a folder of landed tables
* ``streaming`` - incremental, restartable versions of the jobs
"""

__version__ = "0.1.0"
