"""Reports over the cleaned tables and the star schema."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import match_key
from strata.operators.dimensional import share_bounds
from strata.session import scratch_path
from strata.sources.extracts import emit_if


def profit_by_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, sales, cost and gross profit per order year and product version, from silver tables.

    A line takes the version of its product that was valid on its order date: of several the one that
    started last, then the largest id, then the highest cost. Lines without a date or a
    version stay under a NULL id. Sums skip lines where their term is NULL.

    Lines are added up by product and day before they meet the versions, so a product with a large share
    of all lines is no more work than any other.
    """
    both = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    days = sales.groupBy(match_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day")).agg(
        F.count("*").alias("lines"), F.sum("sls_sales").alias("sales"), F.sum("sls_quantity").alias("quantity"),
        F.sum(F.when(both, F.col("sls_sales"))).alias("costed_sales"),
        F.sum(F.when(both, F.col("sls_quantity"))).alias("costed_quantity"),
    )
    # Of versions with the same validity only one can win, which bounds a product's versions by the calendar.
    # They meet each day as one list, so the days are neither multiplied nor sorted to find the winner.
    versions = products.groupBy(match_key("prd_key").alias("key"), "prd_start_dt", "prd_end_dt").agg(
        F.max(F.struct("prd_id", "prd_cost")).alias("best")
    ).groupBy("key").agg(F.collect_list(F.struct("prd_start_dt", "best.prd_id", "best.prd_cost", "prd_end_dt")).alias("versions"))
    day = F.col("day")
    fitting = F.filter("versions", lambda v: (day >= F.coalesce(v.prd_start_dt, day)) & (day <= F.coalesce(v.prd_end_dt, day)))
    costed = days.join(versions, F.col("product") == F.col("key"), "left").withColumn("version", F.array_max(fitting))
    cost = F.col("version.prd_cost")
    return costed.groupBy(F.year("day").alias("order_year"), F.col("version.prd_id").alias("prd_id")).agg(
        F.sum("lines").alias("sales_lines"), F.sum("sales").alias("sales_amount"),
        F.sum(F.col("quantity") * cost).alias("cost_amount"),
        F.sum(F.col("costed_sales") - F.col("costed_quantity") * cost).alias("gross_profit"),
    )


CUBE = {"order_month": "all_months", "country": "all_countries", "category": "all_categories"}


def sales_cube(star: DataFrame) -> DataFrame:
    """Distinct orders, quantity and sales by month, country and category, with every subtotal.

    ``star`` holds facts with their attributes. A dimension that a row adds up is NULL and marked by its
    ``all_`` flag; a missing value is a value of its own.

    Quantities and amounts are added up over the finest cells. Orders are counted from the cells that
    each one touches, so lines are shuffled once by order instead of once for each of the eight levels.
    """
    # Amounts and orders need different columns. Rows that are emitted whole keep all of them for both, so that
    # Spark shuffles the lines of a large star to its dimensions once and reads that shuffle twice.
    rows = star.select(emit_if(F.lit(True), F.struct(
        F.trunc("order_date", "month").alias("order_month"), "country", "category", "order_number", "quantity", "sales_amount")))
    levels = list(product([False, True], repeat=len(CUBE)))

    def in_levels(cell: Column) -> Column:
        """A finest cell as part of each level."""
        return F.array(*[F.struct(
            *[F.when(F.lit(not whole), cell[c]).alias(c) for c, whole in zip(CUBE, level)],
            *[F.lit(whole).alias(flag) for flag, whole in zip(CUBE.values(), level)],
        ) for level in levels])

    cells = rows.groupBy(*CUBE).agg(F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount"))
    amounts = cells.select(F.explode(in_levels(F.struct(*CUBE))).alias("cell"), "quantity", "sales_amount", F.lit(0).alias("orders"))
    touched = rows.where("order_number IS NOT NULL").groupBy("order_number").agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
    counted = touched.select(F.explode(F.array_distinct(F.flatten(F.transform("cells", in_levels)))).alias("cell")).select(
        "cell", *[F.lit(None).cast("long").alias(c) for c in ("quantity", "sales_amount")], F.lit(1).alias("orders"))
    return amounts.unionByName(counted).groupBy("cell").agg(
        F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    ).select("cell.*", "orders", "quantity", "sales_amount")


SCORES = {"recency_score": "last_order_date", "frequency_score": "orders", "monetary_score": "sales_amount"}


def customer_value_scores(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and amount of every buying customer's purchases, each scored from 1 to 5.

    A score is 1 plus a fifth of the share of customers with a lower value, rounded down. Equal values
    score alike; a customer without any order date counts as the least recent.
    """
    buyers = fact.where("customer_key IS NOT NULL").groupBy("customer_key").agg(
        F.max("order_date").alias("last_order_date"), F.count_distinct("order_number").alias("orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("sales_amount"),
    )
    known = buyers.join(customers.select("customer_key", "customer_id"), "customer_key")
    scores = {}
    for score, value in SCORES.items():
        reached = [F.coalesce((F.col(value) >= F.lit(bound)).cast("int"), F.lit(0)) for bound in share_bounds(buyers, value, 5)]
        scores[score] = sum(reached, F.lit(1))
    return known.select("customer_key", "customer_id", "last_order_date", "orders", "sales_amount",
                        *[c.alias(name) for name, c in scores.items()])


def customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later one; from silver tables.

    Lines without an order date or with an unknown customer are left out. Each customer is reduced to the
    months of their purchases first, so neither repeated lines nor a customer with very many matter.
    """
    months = sales.where("sls_order_dt IS NOT NULL").select(
        F.col("sls_cust_id").alias("cst_id"), F.trunc("sls_order_dt", "month").alias("order_month")).distinct()
    bought = months.join(customers.select("cst_id"), "cst_id", "left_semi").groupBy("cst_id").agg(
        F.min("order_month").alias("cohort_month"), F.collect_set("order_month").alias("months"))
    active = bought.select("cohort_month", F.explode("months").alias("order_month")).groupBy("cohort_month", "order_month").agg(
        F.count("*").alias("active_customers"))
    cohorts = active.where("order_month = cohort_month").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    later = F.months_between("order_month", "cohort_month").cast("int")
    return active.join(cohorts, "cohort_month").select(
        "cohort_month", "order_month", later.alias("months_later"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its orders, those of each product, and the lift.

    Lift is how much more often the two meet than if they were bought independently. Orders with the
    same products are counted as one basket before any pair is formed.
    """
    spark = sales.sparkSession
    items = sales.select("sls_ord_num", match_key("sls_prd_key").alias("product")).dropna()
    baskets = items.groupBy("sls_ord_num").agg(F.array_sort(F.collect_set("product")).alias("products"))
    path = scratch_path(spark, "baskets")
    baskets.groupBy("products").agg(F.count("*").alias("orders")).write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.agg(F.sum("orders")).first()[0]
    single = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("orders"))
    pairs = baskets.select("orders", "products", F.posexplode("products").alias("i", "product_a")).select(
        "orders", "product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    for side in "ab":
        together = together.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                           (F.col("orders_together") * F.lit(total) / expected).alias("lift"))
