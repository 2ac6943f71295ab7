"""Sales landing: pipe-separated sales lines typed with rescue, plus file lineage.

``purchases_raw`` holds the lines as read from the files, every field as text, with the
file's path (``source_file``) and modification time (``file_modified``). The bronze job
types the declared columns, rescues what does not fit (including the ``coupon_code``
column that only some files carry) and adds lineage. All steps are per-row projections;
the data-quality counts shuffle once on the file path after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall import schemas
from pitwall.functions.jsonx import is_json_array
from pitwall.functions.temporal import file_name
from pitwall.operators.lineage import with_file_lineage
from pitwall.operators.rescue import RESCUED_COLUMN, as_struct_type, recover_rescued, repair_money, rescue_cast
from pitwall.session import workspace
from pitwall.sources.delimited import FILE_MODIFIED, FILE_PATH
from pitwall.sources.landing import read_landing
from pitwall.sources.read_files import read_files, rescue_json
from pitwall.streaming.file_table import MAX_FILE_AGE, StreamingFileTable, kept_schema, stream_files_to_parquet
from pitwall.tables.sinks import overwrite_parquet, write_and_read

LINEAGE = ["source_file", "file_modified"]
SALES_COLUMNS = [f.split()[0] for f in schemas.SALES.split(", ")]
BRONZE_COLUMNS = [*SALES_COLUMNS, RESCUED_COLUMN, "file_modification_time", "source_file", "ingestion_time"]


def type_sales(raw: DataFrame, fault_column: str | None = None) -> DataFrame:
    """Declared sales types with rescue; the rescued file path is the landed path."""
    typed = rescue_cast(
        raw, schemas.SALES, "source_file", passthrough=LINEAGE, fault_column=fault_column
    )
    out = with_file_lineage(typed.withColumnRenamed("source_file", "_path"), path="_path", modified="file_modified")
    extra = [fault_column] if fault_column else []
    return out.select(*BRONZE_COLUMNS, "_path", *extra)


def sales_bronze_frame(spark: SparkSession, source_dir: str, fault_column: str | None = None) -> DataFrame:
    return type_sales(read_landing(spark, source_dir, "purchases_raw"), fault_column)


def purchases_bronze(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create or replace the sales bronze table: typed columns, rescued values, lineage."""
    df = sales_bronze_frame(spark, source_dir).select(*BRONZE_COLUMNS)
    return write_and_read(df, out_dir or workspace(spark, "bronze", "sales"))


def recover_rescued_coupon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promote the rescued, undeclared ``coupon_code`` text into its own column."""
    return sales_bronze_frame(spark, source_dir).select(
        "order_id", "source_file", recover_rescued("coupon_code").alias("coupon_code")
    )


def repair_rescued_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover revenue rescued because of a currency sign or thousands separators."""
    bronze = sales_bronze_frame(spark, source_dir)
    typed = F.col("purchase_revenue_in_usd")
    repaired = repair_money(F.get_json_object(RESCUED_COLUMN, "$.purchase_revenue_in_usd"))
    return bronze.select(
        "order_id", "source_file",
        F.coalesce(typed, repaired).alias("purchase_revenue_in_usd"),
        (typed.isNull() & repaired.isNotNull()).alias("repaired"),
    )


ORDER_ITEMS = (
    "ARRAY<STRUCT<coupon: STRING, item_id: STRING, item_name: STRING, price_in_usd: DOUBLE, quantity: BIGINT>>"
)
ORDER_COLUMNS = [
    "order_id", "email", "transaction_time", "total_item_quantity", "purchase_revenue_in_usd", "unique_items",
    "coupon_code", "items",
]


def order_lines(bronze: DataFrame) -> DataFrame:
    """Bronze sales lines repaired: typed time and items, revenue and coupon out of the rescued data."""
    repaired = repair_money(F.get_json_object(RESCUED_COLUMN, "$.purchase_revenue_in_usd"))
    return bronze.select(
        "order_id", "email", F.timestamp_micros("transactions_timestamp").alias("transaction_time"),
        "total_item_quantity", F.coalesce("purchase_revenue_in_usd", repaired).alias("purchase_revenue_in_usd"),
        "unique_items", recover_rescued("coupon_code").alias("coupon_code"),
        F.when(is_json_array("items"), F.from_json("items", ORDER_ITEMS)).alias("items"),
        F.col("_path").alias("source_file"),
    )


def check_orders(lines: DataFrame) -> DataFrame:
    """One row per order number: the ``order`` if all its lines agree, else ``conflict``.

    Lines agree when the smallest equals the largest, so each task keeps two lines of an order
    at most, however often one is repeated.
    """
    line = F.struct(*ORDER_COLUMNS)
    ends = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(line).alias("low"), F.max(line).alias("high"))
    return ends.select(F.col("low").alias("order"), (~F.col("low").eqNullSafe(F.col("high"))).alias("conflict"))


def sales_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean orders, one row each, and the quarantine of lines that give none.

    Under the output folder, ``checked/conflict=false`` holds the orders and ``quarantine`` every
    line without an order number ('no_order_id') or at odds with another of its order ('conflict').
    """
    root = out_dir or workspace(spark, "sales", "orders")
    lines = order_lines(sales_bronze_frame(spark, source_dir))
    flat = check_orders(lines).select("order.*", "conflict")
    checked = write_and_read(flat, f"{root}/checked", ["conflict"])
    at_odds = checked.where("conflict").select("order_id", "conflict")
    reason = F.when(F.col("order_id").isNull(), "no_order_id").when(F.col("conflict"), "conflict")
    aside = lines.join(at_odds, "order_id", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    overwrite_parquet(aside.drop("conflict"), f"{root}/quarantine")
    return checked.where(~F.col("conflict")).select(*ORDER_COLUMNS)


def rescued_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed sales file: rows, rows with rescued values and rows with a type fault."""
    bronze = sales_bronze_frame(spark, source_dir, fault_column="_type_fault")
    return bronze.groupBy(F.col("_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(RESCUED_COLUMN).alias("rescued_rows"),
        F.count_if("_type_fault").alias("type_faults"),
    )


def _conv(c: str, kind: str) -> str:
    pat = r"[+-]?[0-9]+" if kind == "int" else r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
    target = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}[kind]
    return f"CASE WHEN regexp_full_match(trim({c}), '{pat}') THEN TRY_CAST(trim({c}) AS {target}) END"


_TYPED = {
    "order_id": "bigint", "transactions_timestamp": "bigint", "total_item_quantity": "int",
    "purchase_revenue_in_usd": "double", "unique_items": "int",
}


def _failed(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '' AND ({_conv(c, _TYPED[c])}) IS NULL)"


_FAULT_SQL = " OR ".join(_failed(c) for c in _TYPED)
_RESCUE_KEYS = ", ".join(f"'{c}', CASE WHEN {_failed(c)} THEN {c} END" for c in SALES_COLUMNS if c in _TYPED)
SALES_TYPED_SQL = f"""
SELECT {_conv('order_id', 'bigint')} AS order_id, email,
       {_conv('transactions_timestamp', 'bigint')} AS transactions_timestamp,
       {_conv('total_item_quantity', 'int')} AS total_item_quantity,
       {_conv('purchase_revenue_in_usd', 'double')} AS purchase_revenue_in_usd,
       {_conv('unique_items', 'int')} AS unique_items, items,
       CASE WHEN {_FAULT_SQL} OR coalesce(coupon_code, '') <> '' THEN
         json_merge_patch('{{}}', json_object({_RESCUE_KEYS},
           'coupon_code', CASE WHEN coalesce(coupon_code, '') <> '' THEN coupon_code END,
           '_file_path', source_file)) END AS _rescued_data,
       file_modified::TIMESTAMP AS file_modification_time,
       regexp_extract(source_file, '([^/]*)$', 1) AS source_file,
       ({_FAULT_SQL}) AS type_fault, source_file AS path
FROM purchases_raw
"""
RECOVER_RESCUED_COUPON_SQL = f"""
SELECT order_id, source_file, json_extract_string(_rescued_data, '$.coupon_code') AS coupon_code
FROM ({SALES_TYPED_SQL})
"""
_MONEY = r"\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?"
REPAIR_RESCUED_REVENUE_SQL = f"""
WITH b AS (SELECT order_id, source_file, purchase_revenue_in_usd AS typed,
                  json_extract_string(_rescued_data, '$.purchase_revenue_in_usd') AS t FROM ({SALES_TYPED_SQL})),
r AS (SELECT *, CASE WHEN regexp_full_match(t, '{_MONEY}') THEN replace(replace(t, '$', ''), ',', '')::DOUBLE END AS fixed FROM b)
SELECT order_id, source_file, coalesce(typed, fixed) AS purchase_revenue_in_usd,
       (typed IS NULL AND fixed IS NOT NULL) AS repaired
FROM r
"""
RESCUED_PER_FILE_SQL = f"""
SELECT path AS file_path, count(*)::BIGINT AS rows, count(_rescued_data)::BIGINT AS rescued_rows,
       count(*) FILTER (WHERE type_fault)::BIGINT AS type_faults
FROM ({SALES_TYPED_SQL}) GROUP BY path
"""

_ITEMS_DUCK = '[{"coupon":"VARCHAR","item_id":"VARCHAR","item_name":"VARCHAR","price_in_usd":"DOUBLE","quantity":"BIGINT"}]'
SALES_ORDERS_SQL = f"""
WITH b AS (SELECT *, json_extract_string(_rescued_data, '$.purchase_revenue_in_usd') AS t FROM ({SALES_TYPED_SQL})),
o AS (
  SELECT DISTINCT order_id, email, make_timestamp(transactions_timestamp) AS transaction_time, total_item_quantity,
         coalesce(purchase_revenue_in_usd, CASE WHEN regexp_full_match(t, '{_MONEY}')
                  THEN replace(replace(t, '$', ''), ',', '')::DOUBLE END) AS purchase_revenue_in_usd,
         unique_items, json_extract_string(_rescued_data, '$.coupon_code') AS coupon_code,
         CASE WHEN CASE WHEN json_valid(items) THEN json_type(items) END = 'ARRAY'
              THEN from_json(items, '{_ITEMS_DUCK}') END AS items
  FROM b WHERE order_id IS NOT NULL)
SELECT * FROM o QUALIFY count(*) OVER (PARTITION BY order_id) = 1
"""


# ---- Sales files read straight from a landing folder --------------------------------

def read_sales_files(
    spark: SparkSession, path: str | None, files=None, landing_root: str | None = None,
    schema: T.StructType | str | None = schemas.SALES,
) -> DataFrame:
    """Pipe-separated sales files, each bound by its own header, typed with rescue."""
    return read_files(
        spark, path, "csv", sep="|", schema=schema, files=files, file_path_root=landing_root
    )


def recover_blank_header(spark: SparkSession, path: str, landing_root: str | None = None) -> DataFrame:
    """Sales files whose first header name is blank: that column is not a named column,
    so it is rescued under ``_c0`` and recovered here as a typed ``order_id``."""
    df = read_files(spark, path, "csv", sep="|", schema_hints="email STRING", file_path_root=landing_root)
    return df.select(
        recover_rescued("_c0", "bigint").alias("order_id"),
        F.col("email").cast("string").alias("email"),
        file_name(FILE_PATH).alias("source_file"),
    )


def read_case_mismatch(spark: SparkSession, path: str, landing_root: str | None = None) -> DataFrame:
    """Sales files with the declared schema bound case-sensitively: a header spelled
    'Email' does not bind to ``email``; its values are rescued under 'Email'."""
    df = read_sales_files(spark, path, landing_root=landing_root)
    return df.select("order_id", "email", F.get_json_object(RESCUED_COLUMN, "$.Email").alias("rescued_email"))


SCHEMA_HINTS = "transactions_timestamp BIGINT, purchase_revenue_in_usd DOUBLE"


def read_with_schema_hints(
    spark: SparkSession, path: str, hints: str = SCHEMA_HINTS, landing_root: str | None = None
) -> DataFrame:
    """Sales files with the format taken from the file suffix, types inferred from the
    data and the ``hints`` overriding some of them. Values that do not fit a hinted type
    are rescued rather than turning the whole column into text."""
    df = read_files(spark, path, sep="|", schema_hints=hints, file_path_root=landing_root)
    return df.withColumn("source_file", file_name(FILE_PATH)).drop(FILE_PATH, FILE_MODIFIED)


def sales_stream_schema(declared: T.StructType | str = schemas.SALES) -> T.StructType:
    """Columns of the sales streaming table: the declared sales columns plus the rescue."""
    return T.StructType(
        [*as_struct_type(declared).fields, T.StructField(RESCUED_COLUMN, T.StringType())]
    )


def inferred_sales_schema(spark: SparkSession, landing: str, root: str) -> T.StructType:
    """Columns and types of the sales files at hand when the table at ``root`` is first opened.

    They are kept: what later files have beyond them, or of another type, is rescued.
    """

    def infer() -> T.StructType:
        found = read_sales_files(spark, landing, schema=None)
        return found.drop(RESCUED_COLUMN, FILE_PATH, FILE_MODIFIED).schema

    return kept_schema(spark, root, infer)


def sales_streaming_table(
    spark: SparkSession,
    landing: str,
    root: str,
    max_files_per_refresh: int | None = None,
    declared: T.StructType | str = schemas.SALES,
) -> StreamingFileTable:
    """The sales streaming table over a landing folder of pipe-separated files.

    Rows are typed and rescued exactly as in the bronze table; the rescued file path is
    relative to the landing folder.
    """

    schema = sales_stream_schema(declared)

    def load(session: SparkSession, paths) -> DataFrame:
        return read_sales_files(session, None, files=paths, landing_root=landing, schema=declared).select(*schema.fieldNames())

    return StreamingFileTable(
        spark, root, landing, load, schema, max_files_per_refresh=max_files_per_refresh,
        landing_root=landing,
    )


QUANTITIES = "order_id STRING, transactions_timestamp BIGINT, total_item_quantity BIGINT"


def read_quantities(spark: SparkSession, path: str) -> DataFrame:
    """Order quantities from Parquet files that may store a column in different types.

    ``rescued_timestamp`` is a stored text that is no whole number.
    """
    rows = read_files(spark, path, "parquet", schema=QUANTITIES)
    return rows.select(
        "order_id", "transactions_timestamp", "total_item_quantity",
        recover_rescued("transactions_timestamp").alias("rescued_timestamp"),
    )


def refresh_json_sales(spark: SparkSession, landing: str, root: str) -> int:
    """Append the sales of JSON files that are new in ``landing`` to the streaming table at ``root``.

    The files are read as a stream of lines, typed and rescued in the stream itself, so
    no file names pass the driver program. Returns the number of rows added.
    """
    lines = spark.readStream.option("recursiveFileLookup", True).option("maxFileAge", MAX_FILE_AGE).text(landing)
    rows = rescue_json(lines, schemas.SALES, root=landing).select(*sales_stream_schema().fieldNames())
    return stream_files_to_parquet(spark, rows, root)


def read_json_sales(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the streaming table that :func:`refresh_json_sales` fills."""
    schema = sales_stream_schema()
    return spark.read.schema(schema).parquet(f"{root}/data").select(*schema.fieldNames())
