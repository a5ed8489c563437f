"""Product recommendations learned from what customers buy.

Customers who buy alike form groups: an implicit-feedback factorisation places them by their
purchases, and k-means splits them. Each group ranks the whole catalog by its own buyers, steadied by
those of all customers. A customer is then given the first products of the group's ranking that
they lack.

No step pairs products with each other or customers with the catalog. Someone who bought
``n`` products finds ``count`` new ones among the first ``n + count`` of the ranking. Most find them
near its top, so only those who don't are compared with the ranking as deep as that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.operators.integrity import number_in_order
from shopledger.operators.models import store_model
from shopledger.operators.running import running

GROUPS = 16
TOP = 100  # places of each ranking in which new products are looked for first


def first_purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``customer_id, product_id, bought_at``: when a customer first bought a catalog product."""
    return (lines.select("order_id", "product_id")
            .join(products.select("product_id"), "product_id", "left_semi")
            .join(orders.select("order_id", "customer_id", "order_date"), "order_id")
            .groupBy("customer_id", "product_id").agg(F.min("order_date").alias("bought_at")))


def buying_groups(bought: DataFrame, groups: int = GROUPS, seed: int = 7):
    """``customer_id, group`` for every customer in ``bought``, with the two fitted models.

    The factorisation takes ids up to 2**31, so customers and products are numbered first.
    """
    customers = number_in_order(bought.select("customer_id").distinct(), ["customer_id"], "user")
    items = number_in_order(bought.select("product_id").distinct(), ["product_id"], "item")
    pairs = (bought.join(customers, "customer_id").join(items, "product_id")
             .select(F.col("user").cast("int"), F.col("item").cast("int"), F.lit(1.0).alias("once")))
    factors = ALS(rank=12, maxIter=8, regParam=0.1, implicitPrefs=True, userCol="user",
                  itemCol="item", ratingCol="once", seed=seed).fit(pairs)
    placed = factors.userFactors.select("id", array_to_vector("features").alias("place"))
    split = Pipeline(stages=[
        Normalizer(inputCol="place", outputCol="direction"),
        KMeans(k=groups, featuresCol="direction", predictionCol="group", seed=seed)]).fit(placed)
    member = split.transform(placed).select(F.col("id").cast("bigint").alias("user"), "group")
    return customers.join(member, "user").select("customer_id", "group"), factors, split


def ranked_products(bought: DataFrame, members: DataFrame, products: DataFrame,
                    groups: int = GROUPS, steadying: int = 1000) -> DataFrame:
    """``group, position, product_id``: the whole catalog from each group's favourite down.

    A product's score is its buyers in the group and its share of all customers times
    ``steadying``, as if that many more average customers belonged to each group. Ties go to the
    smaller id.
    """
    everyone = members.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("everyone"))
    overall = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    within = bought.join(members, "customer_id").groupBy("group", "product_id").agg(
        F.count(F.lit(1)).alias("here"))
    share = F.coalesce("buyers", F.lit(0)) / F.col("everyone")
    scored = (products.select("product_id").distinct().join(overall, "product_id", "left")
              .crossJoin(F.broadcast(everyone))  # one row
              .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
              .join(within, ["group", "product_id"], "left")
              .select("group", "product_id", F.lit(1).alias("one"),
                      (-F.coalesce("here", F.lit(0)) - steadying * share).alias("order")))
    return (running(scored, ["group"], ["order", "product_id"], {"position": (F.sum, "one")})
            .select("group", "position", "product_id"))


def first_unbought(ranking: DataFrame, members: DataFrame, bought: DataFrame,
                   count: int = 10, top: int = TOP) -> DataFrame:
    """``customer_id, rank, product_id``: the first ``count`` products of the group's ranking that
    each member hasn't bought; fewer only if the catalog has no more."""
    first = ranking.where(F.col("position") <= top)  # few rows for each group, whatever the catalog
    lists = first.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("position", "product_id")))
                                       .getField("product_id").alias("first"))
    had = (bought.join(F.broadcast(first.select("product_id").distinct()), "product_id", "left_semi")
           .groupBy("customer_id").agg(F.collect_set("product_id").alias("had")))
    new = F.array_except("first", F.coalesce("had", F.array().cast("array<bigint>")))
    seen = (members.join(had, "customer_id", "left").join(F.broadcast(lists), "group")
            .select("customer_id", "group", F.slice(new, 1, count).alias("new")).checkpoint())
    found = (seen.where(F.size("new") == count)
             .select("customer_id", F.posexplode("new").alias("rank", "product_id"))
             .withColumn("rank", F.col("rank") + 1))

    others = seen.where(F.size("new") < count).select("customer_id", "group")
    bought = bought.join(others, "customer_id", "left_semi")
    reach = (bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
             .join(others, "customer_id")
             .select("customer_id", "group",
                     F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n") + count))
                     .alias("position")))
    order = Window.partitionBy("customer_id").orderBy("position")
    return found.unionByName(
        reach.join(ranking, ["group", "position"])
        .join(bought, ["customer_id", "product_id"], "left_anti")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .select("customer_id", "rank", "product_id"))


def hit_share(recommended: DataFrame, later: DataFrame) -> float | None:
    """Share of the customers in ``later`` who bought one of their recommended products there."""
    buyers = later.select("customer_id").distinct().count()
    hits = (later.join(recommended, ["customer_id", "product_id"], "left_semi")
            .select("customer_id").distinct().count())
    return hits / buyers if buyers else None


def product_recommendations(spark: SparkSession, orders: DataFrame, lines: DataFrame,
                            products: DataFrame, path: str, cutoff: dt.datetime,
                            count: int = 10) -> DataFrame:
    """``count`` new products for each customer who bought one before ``cutoff``.

    Only purchases before ``cutoff`` are learned from. Under the new folder ``path`` are stored the
    customers' groups, the rankings, the best sellers and the fitted models, with the share of
    customers whose next new products include a recommended one, beside the share that best
    sellers reach.
    """
    first_purchases(orders, lines, products).write.parquet(f"{path}/purchases")
    purchases = spark.read.parquet(f"{path}/purchases")
    bought = purchases.where(F.col("bought_at") < F.lit(cutoff)).select("customer_id", "product_id")
    alone = bought.select("customer_id").distinct().withColumn("group", F.lit(0))
    members, factors, split = (alone, None, None) if bought.isEmpty() else buying_groups(bought)
    members.write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    ranked_products(bought, members, products).write.parquet(f"{path}/ranking")
    found = first_unbought(spark.read.parquet(f"{path}/ranking"), members, bought, count)
    found.write.parquet(f"{path}/recommendations")
    found = spark.read.parquet(f"{path}/recommendations")
    if factors:
        later = (purchases.where(F.col("bought_at") >= F.lit(cutoff))
                 .join(members, "customer_id", "left_semi")).persist()
        everyone = members.withColumn("group", F.lit(0))
        ranked_products(bought, everyone, products, groups=1).write.parquet(f"{path}/best_sellers")
        # Best sellers are only compared, so just those who buy again need a list of them.
        best = first_unbought(spark.read.parquet(f"{path}/best_sellers"),
                              everyone.join(later, "customer_id", "left_semi"), bought, count)
        factors.write().save(f"{path}/factors")
        store_model(spark, split, path, {"hit_share": hit_share(found, later),
                                         "best_sellers_hit_share": hit_share(best, later)})
        later.unpersist()
    return found
