"""Structured Streaming jobs over arriving payment lines and deliveries.

Each job reads lines as a file stream (any order, any batch sizes) and keeps
its progress in a checkpoint beside its sink, so a stopped and restarted
query neither loses nor repeats lines:

* ingest: exact copies of a line are dropped by the state store
  (``dropDuplicates`` on the transaction id, no watermark, so no line is
  dropped for being late) and new lines go to a Parquet file sink, whose
  commit log makes the appends exactly-once;
* delivery upserts: each batch is merged into the stored table, of which it
  rewrites only the id ranges it touches. The merge takes a maximum, so a
  replayed batch changes nothing;
* client totals: each batch replaces the sums of the contracts it changed, and
  the totals follow from the sums. A replayed batch brings the same sums;
* alerts: a stream-static join of new default lines with the stored risk
  table;
* monthly defaults: a streaming aggregation without watermark, its whole
  (small) result stored as a new version of the table after each batch.

Every sink is a table of the catalog from the start, and current after each
batch. Copies are recognised however late they
come, so the state holds every transaction id: large runs need the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from payrisk.functions import epoch_to_ntz, is_default, month_start, nan_to_null
from payrisk.operators.joins import lookup_join
from payrisk.plans.cleaning import CLEAN_PAYMENT_COLUMNS
from payrisk.plans.deliveries import MERGED_COLUMNS, id_range, upsert
from payrisk.plans.risk import SUMMABLE, contract_totals, sum_contracts
from payrisk.sources.buckets import BucketedTable
from payrisk.sources.warehouse import Warehouse

def line_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the Parquet files of ``folder`` whose names match the glob
    ``name``, as a stream; files added later are read by later batches."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def clean_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "transaction_id",
        "contract_id",
        "client_id",
        nan_to_null("payment_amt").alias("payment_amt"),
        "payment_code",
        epoch_to_ntz("transaction_date").alias("transaction_datetime"),
    )


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


class _Refresh(StreamingQueryListener):
    """Lets readers of a table see each batch that a file sink has committed."""

    def __init__(self, wh: Warehouse, table: str):
        self.wh, self.table = wh, table

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.wh.spark.catalog.refreshTable(self.wh.name(self.table))

    def onQueryTerminated(self, event) -> None:
        pass


def _append(rows: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """Append a stream of rows to ``table``, which is in the catalog before the first batch."""
    path = wh.ensure().path(table)
    wh.register(table, path, rows.schema)
    refresh = _Refresh(wh, table)
    wh.spark.streams.addListener(refresh)
    try:
        _run(rows.writeStream.format("parquet").outputMode("append").option("path", path), f"{path}_checkpoint")
    finally:
        wh.spark.streams.removeListener(refresh)
    return wh.register(table, path, rows.schema)


# -- ingest --------------------------------------------------------------------------------


def ingest_stream(lines: DataFrame, wh: Warehouse, table: str = "raw_payments") -> DataFrame:
    """Append each transaction's first arriving line to ``table``."""
    return _append(clean_lines(lines).dropDuplicates(["transaction_id"]), wh, table).select(*CLEAN_PAYMENT_COLUMNS)


# -- delivery upserts --------------------------------------------------------------------------


def delivery_upsert_stream(deliveries: DataFrame, payments: DataFrame, wh: Warehouse, width: int, table: str = "payments_upserted") -> DataFrame:
    """Apply streamed delivery lines to ``payments`` (clean, one per id) in the
    stored ``table``; the highest delivery number wins whatever the arrival order.

    The table is kept in ranges of ``width`` ids. After each batch it holds one
    line per transaction id.
    """
    stored = BucketedTable(wh, table, id_range)
    if not stored.started:
        stored.replace(payments.select(*CLEAN_PAYMENT_COLUMNS, F.lit(None).cast("int").alias("delivery_no")), None, size=width)

    def write(batch: DataFrame, batch_id: int):
        touched = stored.buckets_of(batch)
        if touched:
            stored.replace(upsert(stored.rows(touched), batch), touched)

    _run(deliveries.writeStream.foreachBatch(write), f"{wh.path(table)}_checkpoint")
    return stored.rows().select(*MERGED_COLUMNS)


# -- running client totals ---------------------------------------------------------------------


def client_totals_stream(lines: DataFrame, wh: Warehouse, table: str = "client_totals") -> DataFrame:
    """Keep per-client lifetime totals current as lines arrive.

    The state holds the running sums of every client and contract, over the
    first copy of each line. A batch brings the sums that it changed; they
    replace the stored ones, and the totals are added up from these.
    """
    contracts = f"{table}_contracts"
    sums = contract_totals(clean_lines(lines).dropDuplicates(["transaction_id"]))
    wh.load_if_absent(wh.spark.createDataFrame([], sums.schema), contracts)
    wh.load_if_absent(sum_contracts(wh.table(contracts)), table)

    def write(batch: DataFrame, batch_id: int):
        both = wh.table(contracts).withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        newest = both.groupBy("client_id", "contract_id").agg(F.max_by(F.struct(*SUMMABLE), "_new").alias("sums"))
        stored = wh.replace_table(newest.select("client_id", "contract_id", "sums.*"), contracts)
        wh.replace_table(sum_contracts(stored), table)

    _run(sums.writeStream.outputMode("update").foreachBatch(write), f"{wh.path(table)}_checkpoint")
    return wh.table(table)


# -- alerts ------------------------------------------------------------------------------------


def risky_alert_stream(lines: DataFrame, risks: DataFrame, wh: Warehouse, table: str = "risky_client_alerts") -> DataFrame:
    """One alert per new default line of a client tiered High or Critical."""
    risky = risks.where(F.col("risk_level").isin("High", "Critical")).select("client_id", "risk_level", "risk_score")
    defaults = clean_lines(lines).dropDuplicates(["transaction_id"]).where(is_default())
    alerts = lookup_join(defaults, risky, "client_id", "inner").select(
        "transaction_id", "client_id", "transaction_datetime", "payment_amt", "risk_level", "risk_score"
    )
    return _append(alerts, wh, table)


# -- monthly defaults ---------------------------------------------------------------------------


def monthly_defaults_stream(lines: DataFrame, dim_clients: DataFrame, wh: Warehouse, table: str = "monthly_defaults_by_type") -> DataFrame:
    """Defaults per (business type, month start); late lines count in their own
    month. The result has one row per observed (type, month) and is stored
    whole after each batch."""
    wh.ensure()
    defaults = (
        clean_lines(lines)
        .dropDuplicates(["transaction_id"])
        .where(is_default() & F.col("transaction_datetime").isNotNull())
        .select("client_id", month_start("transaction_datetime").alias("month_start"))
    )
    typed = lookup_join(defaults, dim_clients.select("client_id", "entity_type"), "client_id", "left")
    counts = typed.groupBy("entity_type", "month_start").agg(F.count(F.lit(1)).alias("defaults"))

    def write(batch: DataFrame, batch_id: int):
        wh.replace_table(batch, table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{wh.path(table)}_checkpoint")
    wh.load_if_absent(wh.spark.createDataFrame([], counts.schema), table)
    return wh.table(table).select("entity_type", "month_start", "defaults")
