"""Queries that run a load, export or archive job in a scratch warehouse and read back the result."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.functions.numbers import to_cents
from playtrace.functions.times import day_of, month_of
from playtrace.plans import archive, ingest
from playtrace.plans.backup import parse_session_id
from playtrace.schemas import wire_name
from playtrace.session import create_scratch_folder, union_all
from playtrace.sources import documents
from playtrace.sources.catalog import write_product_catalog
from playtrace.sources.inspection import ACCEPTED
from playtrace.sources.logs import Logs
from playtrace.sources.warehouse import Warehouse

FIRST_CURRENT_MONTH = date(2025, 5, 1)


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all sources, rerun the sessions step, and return each table's counts and date range."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    ingest.load_sources(warehouse, logs, "all")
    ingest.load_sources(warehouse, logs, "sessions")

    def summarize_table(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        date_columns = {"event_datetime", "signon_date", "created_at"}.intersection(
            df.columns
        )
        day = day_of(*date_columns) if date_columns else F.lit(None).cast("date")
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_ids"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )

    return union_all(map(summarize_table, ingest.SOURCE_TABLES))


def profile_imported_columns(warehouse: Warehouse) -> DataFrame:
    """Return counts and totals for each column imported from game servers, for reconciliation."""
    measures = {
        name: F.col(name) for name in ("event_length_seconds", "kills", "deaths")
    }
    measures["purchase_price"] = to_cents("purchase_price")

    def profile_column(table_name: str, column: str) -> Column:
        total = (
            F.zeroifnull(F.sum(measures[column]))
            if column in measures
            else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(wire_name(column)).alias("wire_name"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_rows"),
            F.count_distinct(column).alias("distinct_values"),
            total.alias("value_total"),
        )

    def profile_table(table_name: str) -> DataFrame:
        df = warehouse.read(table_name)
        profiles = df.agg(
            F.array(
                *(profile_column(table_name, column) for column in df.columns)
            ).alias("profiles")
        )
        return profiles.select(F.inline("profiles"))

    return union_all(map(profile_table, ingest.WIRE_TABLES))


def write_session_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Export the live feed as session documents, then read back and summarize each document."""
    export_path = documents.write_session_documents(
        Logs(spark, folder).heartbeats(), create_scratch_folder(spark, "export").path
    )
    return documents.describe_export(spark, export_path)


def describe_restored_files(warehouse: Warehouse) -> DataFrame:
    """Return each restored session's file name and the byte count and SHA-256 of its stored payload."""
    accepted_files = (
        warehouse["event_session"].files().filter(F.col("status") == ACCEPTED)
    )
    session_files = accepted_files.select(
        parse_session_id(F.col("file_name")).alias("session_id"), "file_name"
    )
    payload_stats = (
        warehouse["event_session"]
        .read()
        .select(
            "session_id",
            F.octet_length("raw_response").cast("long").alias("byte_count"),
            F.sha2("raw_response", 256).alias("text_sha256"),
        )
    )
    return session_files.join(payload_stats, "session_id")


def load_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog as CSV, load it into the product dimension and return that table."""
    warehouse = Warehouse.scratch(spark)
    export_path = write_product_catalog(
        Logs(spark, folder).products(), create_scratch_folder(spark, "export").path
    )
    ingest.load_product_catalog(warehouse, export_path)
    return warehouse.read("dim_products")


def append_transaction_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append the daily inbox batches to the transaction table and report which were accepted."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    ingest.load_sources(warehouse, logs, "transactions")
    return ingest.append_transaction_batches(warehouse, logs.inbox())


def replace_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each inbox batch by transaction ID and return the resulting transactions."""
    warehouse = Warehouse.scratch(spark)
    logs = Logs(spark, folder)
    ingest.upsert_transactions(
        warehouse,
        logs.as_delivered("event_transaction"),
        logs.as_delivered("transaction_inbox"),
    )
    return warehouse.read("corrected_transactions").select(
        "transaction_id",
        "player_id",
        "event_datetime",
        "purchase_item",
        "purchase_price",
        "batch_date",
    )


def archive_heartbeats(
    spark: SparkSession, folder: str, cutoff_month: date = FIRST_CURRENT_MONTH
) -> DataFrame:
    """Ingest the live feed, archive months before ``cutoff_month``, and return counts per store and month."""
    warehouse = Warehouse.scratch(spark)
    archive.ingest_heartbeat_feed(warehouse, Logs(spark, folder))
    archive.archive_heartbeats(warehouse, cutoff_month)
    store_tables = {"current": "player_heartbeats", "archive": "archived_heartbeats"}
    all_heartbeats = union_all(
        warehouse.read(table_name).withColumn("store", F.lit(store))
        for store, table_name in store_tables.items()
    )
    return all_heartbeats.groupBy(
        "store", month_of("event_datetime").alias("year_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("session_id").alias("session_count"),
    )
