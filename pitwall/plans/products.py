"""Product lists: typed with rescue, and prices repaired that only carry a currency sign or separators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.lineage import with_file_lineage
from pitwall.operators.rescue import RESCUED_COLUMN, recover_rescued, repair_money
from pitwall.sources.delimited import FILE_MODIFIED, FILE_PATH
from pitwall.sources.read_files import read_files
from pitwall.tables.sinks import write_and_read

PRODUCTS = "item_id STRING, name STRING, price DOUBLE"


def read_product_files(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated product lists with a header, plain or compressed, with prices typed and rescued.

    Empty texts are NULL. File paths are relative to ``path``.
    """
    lists = read_files(spark, path, "csv", schema=PRODUCTS, file_path_root=path)
    return lists.withColumns({c: F.nullif(c, F.lit("")) for c in ("item_id", "name")})


def land_products(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Create or replace the products table from the lists under ``path``: typed, rescued and repaired prices, and lineage."""
    lists = read_product_files(spark, path)
    repaired = F.coalesce("price", repair_money(recover_rescued("price"))).alias("repaired_price")
    named = lists.select("item_id", "name", "price", RESCUED_COLUMN, repaired, FILE_PATH, FILE_MODIFIED)
    return write_and_read(with_file_lineage(named, path=FILE_PATH, modified=FILE_MODIFIED).drop(FILE_PATH, FILE_MODIFIED), out_dir)


def prices_and_rescued(spark: SparkSession, path: str) -> DataFrame:
    """Product lists with the text of each price that is no number."""
    lists = read_product_files(spark, path)
    return lists.select("item_id", "name", "price", recover_rescued("price").alias("rescued_price"))
