"""Jobs over the order-processing sample tables shipped with the course data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlake.sources.tables import load


def order_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per region: orders joined to customers, nations and regions.

    Revenue is summed as decimal(18,2) so the total is exact.  The nation and
    region tables are dimension tables of fixed size, so Spark broadcasts
    them; orders and customers join on the customer key.
    """
    o = load(spark, data_dir, "orders", check=False).select("o_custkey", "o_totalprice")
    c = load(spark, data_dir, "customer", check=False).select("c_custkey", "c_nationkey")
    n = load(spark, data_dir, "nation", check=False).select("n_nationkey", "n_regionkey")
    r = load(spark, data_dir, "region", check=False).select("r_regionkey", "r_name")
    j = o.join(c, o.o_custkey == c.c_custkey).join(F.broadcast(n), F.col("c_nationkey") == F.col("n_nationkey")) \
        .join(F.broadcast(r), F.col("n_regionkey") == F.col("r_regionkey"))
    return j.groupBy("r_name").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("o_totalprice").cast("decimal(18,2)")).alias("revenue"))


def select_constant(spark: SparkSession, expression: str = "1 + 1") -> DataFrame:
    """Evaluate an SQL expression with no input table: one row, one column named ``value``."""
    return spark.sql(f"SELECT {expression} AS value")
