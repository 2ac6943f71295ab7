"""Prices paid for sold items beside the list prices that were valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.rescue import convert_text, repair_money
from pitwall.plans.sales import SALES_ORDERS_SQL, sales_orders
from pitwall.sources.landing import read_landing


def price_history(products: DataFrame) -> DataFrame:
    """``item_id, history``: an item's list prices with the time from which each holds.

    Of several prices listed at one time the lowest counts. Repeated lines are reduced before an
    item's prices come together, so its history is as long as the number of lists.
    """
    price = F.coalesce(convert_text(F.col("price"), T.DoubleType()), repair_money(F.col("price")))
    listed = products.select("item_id", F.col("file_modified").alias("listed_at"), price.alias("list_price"))
    once = listed.where("item_id <> '' and list_price is not null").groupBy("item_id", "listed_at").agg(F.min("list_price").alias("list_price"))
    return once.groupBy("item_id").agg(F.collect_list(F.struct("listed_at", "list_price")).alias("history"))


def with_list_price(items: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``list_price`` and ``listed_at``, valid at ``transaction_time``, to ``items`` (item_id and others).

    A plain join on the item, which Spark can split where one item makes up most sales.
    """
    valid = F.array_max(F.filter("history", lambda price: price["listed_at"] <= F.col("transaction_time")))
    found = items.join(history, "item_id", "left").withColumn("valid", valid)
    return found.select(*items.columns, "valid.list_price", "valid.listed_at")


def sales_against_list_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold item with the price paid and the list price when its order was placed."""
    orders = sales_orders(spark, source_dir)
    items = orders.select("order_id", "transaction_time", F.posexplode("items").alias("at", "item"))
    items = items.select("order_id", "transaction_time", (F.col("at") + 1).alias("item_no"), "item.item_id", "item.price_in_usd")
    priced = with_list_price(items, price_history(read_landing(spark, source_dir, "products")))
    return priced.select("order_id", "item_no", "item_id", "price_in_usd", "list_price", "listed_at")


_PRICE = r"""CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(price) AS DOUBLE)
     WHEN regexp_full_match(price, '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?') THEN replace(replace(price, '$', ''), ',', '')::DOUBLE END"""
SALES_AGAINST_LIST_PRICE_SQL = f"""
WITH items AS (SELECT order_id, transaction_time, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS item_no
               FROM ({SALES_ORDERS_SQL})),
listed AS (SELECT item_id, file_modified::TIMESTAMP AS listed_at, min({_PRICE}) AS list_price
           FROM products WHERE item_id <> '' AND {_PRICE} IS NOT NULL GROUP BY ALL)
SELECT order_id, item_no, item.item_id AS item_id, item.price_in_usd AS price_in_usd,
       arg_max(list_price, listed_at) AS list_price, max(listed_at) AS listed_at
FROM items LEFT JOIN listed ON listed.item_id = item.item_id AND listed_at <= transaction_time
GROUP BY ALL
"""
