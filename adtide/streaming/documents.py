"""DV document stream: fetched reports loaded into their target tables as they land.

Each batch of landed documents drops those that an earlier batch handled, then cuts, parses and
types the others.  Their rows become a partition of their own in each target table, and the list
of loaded documents one in the loaded folder.  A replayed batch replaces both, so each document's
rows are in its table once, and a batch costs as much as its documents, however long the tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.plans import dv
from adtide.sinks.reports import registry_names, write_report_tables
from adtide.sinks.tables import Warehouse
from adtide.streaming.common import BATCH_COLUMN, drain, write_batch


def load_batch(batch: DataFrame, batch_id: int, routes: DataFrame, targets: DataFrame,
               loaded_path: str, warehouse: Warehouse) -> None:
    batch = batch.dropDuplicates(["doc_id"])
    try:
        earlier = batch.sparkSession.read.parquet(loaded_path).filter(F.col(BATCH_COLUMN) != batch_id)
        batch = batch.join(earlier.select("doc_id"), "doc_id", "left_anti")
    except AnalysisException:  # nothing loaded yet
        pass
    documents = warehouse.stage(dv.dv_documents(batch, routes), "dv-batch")
    write_report_tables(warehouse, dv.dv_records(documents), registry_names(routes), lambda table: "append",
                        dv.SOURCE_COLUMN, declared=dv.declared_columns(targets), batch=batch_id)
    write_batch(dv.loaded_documents(documents), loaded_path, batch_id)


def dv_reports_stream(spark: SparkSession, landing: str, schema: T.StructType, routes: DataFrame,
                      targets: DataFrame, loaded_path: str, warehouse: Warehouse, checkpoint: str,
                      max_files: int = 1) -> None:
    """Drain the landed documents into the target tables."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
              .parquet(landing))
    drain(stream, lambda b, i: load_batch(b, i, routes, targets, loaded_path, warehouse), checkpoint)


def read_loaded(spark: SparkSession, loaded_path: str) -> DataFrame:
    """The loaded documents with their tables and numbers of rows."""
    return spark.read.parquet(loaded_path).select("doc_id", "table_name", "data_rows")
