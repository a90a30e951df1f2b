"""Read and write the product catalogue, a CSV with a header row that the shop team maintains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions.times import format_time, parse_time
from playtrace.sources.files import validate_export_path

# Maps each column name to its header in the catalogue CSV.
CSV_HEADER = {
    "product_id": "productId",
    "product_sku": "productSku",
    "product_name": "productName",
    "tier": "tier",
    "purchase_price": "purchasePrice",
    "transaction_type": "transactionType",
    "is_recurring": "isRecurring",
    "billing_cycle": "cycle",
    "created_at": "createdAt",
    "last_modified_at": "lastModifiedAt",
}
_TIMESTAMP_COLUMNS = ("created_at", "last_modified_at")

# Use RFC 4180 quoting and no trimming: Spark's defaults would corrupt backslashes and strip whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_product_catalog(products_df: DataFrame, output_dir: str) -> str:
    """Export the catalogue to ``<output_dir>/product_catalog``, overwriting any previous export.

    Booleans are written as ``True`` or ``False``, timestamps as ISO-8601, and nulls and empty
    strings as empty fields. Returns the export path.
    """
    schemas.validate_schema("product catalogue", products_df.schema, schemas.PRODUCTS)
    formatted_columns = {name: format_time(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    formatted_columns["is_recurring"] = F.initcap(F.col("is_recurring").cast("string"))
    export_df = (
        products_df.withColumns(formatted_columns)
        .select(*CSV_HEADER)
        .toDF(*CSV_HEADER.values())
    )
    path = validate_export_path(
        products_df.sparkSession, output_dir, "product_catalog", "part-"
    )
    export_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(path, "overwrite")
    return path


def read_product_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue CSV file or directory into a typed products DataFrame.

    A mismatched header or malformed record fails the job that reads it.
    """
    file_schema = schemas.columns(
        **{
            header: (
                schemas.TEXT
                if name in _TIMESTAMP_COLUMNS
                else schemas.PRODUCTS[name].dataType
            )
            for name, header in CSV_HEADER.items()
        }
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    products_df = reader.schema(file_schema).csv(path).toDF(*CSV_HEADER)
    for name in _TIMESTAMP_COLUMNS:
        parse_error = F.raise_error(
            F.concat(F.lit(f"unreadable {CSV_HEADER[name]}: "), name)
        )
        timestamp = F.coalesce(parse_time(F.col(name)), parse_error)
        products_df = products_df.withColumn(
            name, F.when(F.col(name).isNotNull(), timestamp)
        )
    return products_df
