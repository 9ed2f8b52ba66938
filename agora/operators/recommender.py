"""Products that are new to a shopper, learned from what all shoppers did.

The model factorizes who acted on what (MLlib's implicit ALS). A shopper who knows ``m`` products
gets the ``m + 10`` best ones, of which at least ten are new if there are so many, so nothing is
recommended by filtering a fixed list.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIONS = ("click", "view", "add_to_cart", "purchase")
BUCKETS = 4096


def known_products(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` of named users' actions on products."""
    user = F.col("user_id")
    return (events.where(F.col("action_type").isin(*ACTIONS) & F.col("product_id").isNotNull()
                         & user.isNotNull() & ~user.isin("", "anonymous"))
            .select("user_id", "product_id").distinct())


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values of ``column``, numbered from 1 without gaps and without one sort over all."""
    v = values.select(column).distinct().withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(BUCKETS)))
    sizes = v.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(column))
    return v.join(before, "bucket").select(column, (F.col("before") + place).cast("int").alias(number))


def _first_new(ranked: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best products that they do not know, ranked from 1."""
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return (ranked.join(known, ["user_id", "product_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", "score"))


def recommend_new(known: DataFrame, k: int = 10, factors: int = 32, alpha: float = 10.0) -> DataFrame:
    """For every user of ``known``, the ``k`` best products that are new to them; no rows for no users."""
    users, products = numbered(known, "user_id", "user"), numbered(known, "product_id", "product")
    ratings = (known.join(users, "user_id").join(products, "product_id")
               .select("user", "product", F.lit(1.0).alias("rating")).checkpoint())
    if ratings.isEmpty():
        return known.selectExpr("user_id", "1 AS rank", "product_id", "0D AS score")
    model = ALS(rank=factors, alpha=alpha, implicitPrefs=True, userCol="user", itemCol="product",
                ratingCol="rating", seed=1).fit(ratings)
    # Users who know 5 to 8 products are asked about together, and so on by powers of two.
    size = F.pow(F.lit(2), F.ceil(F.log2("n"))).cast("int")
    sized = ratings.groupBy("user").agg(F.count(F.lit(1)).alias("n")).select("user", size.alias("size")).checkpoint()
    ranked = None
    for (known_size,) in sized.select("size").distinct().orderBy("size").collect():
        part = model.recommendForUserSubset(sized.where(F.col("size") == known_size), known_size + k)
        ranked = part if ranked is None else ranked.unionByName(part)
    named = (ranked.select("user", F.inline("recommendations")).join(users, "user").join(products, "product")
             .select("user_id", "product_id", F.col("rating").cast("double").alias("score")))
    return _first_new(named, known, k)


def most_popular(known: DataFrame, k: int = 10) -> DataFrame:
    """For every user, the ``k`` products with the most users that are new to them."""
    sizes = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    longest = sizes.agg(F.max("n")).first()[0] or 0
    popular = (known.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("score"))
               .orderBy(F.col("score").desc(), "product_id").limit(longest + k))
    places = popular.withColumn("place", F.row_number().over(Window.orderBy(F.col("score").desc(), "product_id")))
    wanted = sizes.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("n") + k).cast("int"))).alias("place"))
    return _first_new(wanted.join(places, "place"), known, k)


def hits(recommended: DataFrame, known: DataFrame, later: DataFrame) -> DataFrame:
    """``judged`` users, who later act on a product new to them, and those with such a product recommended."""
    new = later.join(known, ["user_id", "product_id"], "left_anti").join(known.select("user_id").distinct(), "user_id")
    found = recommended.select("user_id", "product_id", F.lit(1).alias("hit"))
    per_user = new.join(found, ["user_id", "product_id"], "left").groupBy("user_id").agg(F.count("hit").alias("found"))
    return per_user.agg(F.count(F.lit(1)).alias("judged"), F.count_if(F.col("found") > 0).alias("hits"))
