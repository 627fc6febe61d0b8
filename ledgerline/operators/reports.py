"""Gold reports over the transaction fact table.

All reports are aggregates with map-side partial aggregation, so a customer
holding a large share of the rows costs one partial row per task, not a hot
shuffle partition. Distinct counts are planned by Spark as a two-level
aggregate keyed first on (group, transaction_id), which spreads a hot group
across the cluster. The favourite product is an aggregate too: the maximum of
(quantity, -product_id) per customer, so no window or per-customer sort is
needed and ties go to the smallest product id.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, Window, functions as F

MONEY_SUM = "decimal(28,6)"
MEAN_PRICE = "decimal(19,2)"


def _year_month(date_col: str = "transaction_date") -> list[Column]:
    return [F.year(date_col).alias("transaction_year"), F.month(date_col).alias("transaction_month")]


def exact_mean_2dp(price: Column) -> Column:
    """Mean of a decimal(18,6) column rounded to 2 places, halves away from zero.

    The division keeps 16 fraction digits; a second rounding can then only matter
    for groups of more than 2e10 rows. The sum is the one that reports show beside
    the mean, so it is kept and shuffled once.
    """
    rows = F.nullif(F.count(price), F.lit(0)).cast("decimal(11,0)")
    return F.round(F.sum(price).cast(MONEY_SUM) / rows, 2).cast(MEAN_PRICE)


def customer_product_quantities(facts: DataFrame) -> DataFrame:
    """Per (customer, product): summed quantity and number of fact rows."""
    return facts.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("fact_rows")
    )


def customer_insights(facts: DataFrame) -> DataFrame:
    """Lifetime spend (sum of price), items, distinct transactions and favourite product per customer.

    Sums are taken per product first, where few rows are left, and the transactions counted
    from their ids alone, so that shuffled rows stay narrow. One aggregate brings both together.
    """
    best = F.struct(F.sum("quantity").alias("quantity"), (-F.col("product_id").cast("bigint")).alias("neg_pid"))
    products = facts.groupBy("customer_id", "product_id").agg(F.sum("price").alias("spent"), F.sum("quantity").alias("items"), best.alias("best"))
    transactions = facts.select("customer_id", "transaction_id").distinct()
    totals = products.unionByName(transactions, allowMissingColumns=True).groupBy("customer_id").agg(
        F.sum("spent").cast(MONEY_SUM).alias("total_spent"),
        F.sum("items").alias("total_items"),
        F.count("transaction_id").alias("total_transactions"),
        F.max("best").alias("best"),
    )
    return totals.select(
        "customer_id",
        "total_spent",
        "total_items",
        "total_transactions",
        (-F.col("best.neg_pid")).cast("int").alias("favorite_product_id"),
        F.col("best.quantity").alias("favorite_product_quantity"),
    )


def customer_monthly_totals(facts: DataFrame, with_tax: bool = False) -> DataFrame:
    """Spend, items, mean price per row and distinct transactions per customer and calendar month, and if wanted the tax.

    A customer's rows without a date form one group with NULL year and month.
    """
    return facts.groupBy("customer_id", *_year_month()).agg(
        F.sum("price").cast(MONEY_SUM).alias("total_spent"),
        F.sum("quantity").alias("total_items"),
        exact_mean_2dp(F.col("price")).alias("avg_spent_per_transaction"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        *([F.sum("tax").cast(MONEY_SUM).alias("total_tax")] if with_tax else []),
    )


def product_monthly_totals(facts: DataFrame) -> DataFrame:
    """Quantity, spend, distinct buyers and distinct transactions per product and month."""
    return facts.groupBy("product_id", *_year_month()).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("price").cast(MONEY_SUM).alias("total_spent"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_distinct("transaction_id").alias("total_transactions"),
    )


def product_name_periods(silver: DataFrame) -> DataFrame:
    """Every name that a product has had, with the first and last day of the period in which it applied.

    A product's name on a day is the one on most of its rows of that day, ties going to
    the first by code points. The last period has no last day. Rows without a date or name
    don't count. Rows are counted by day first, so a window over a product holds one row a day.
    """
    named = silver.where("transaction_date IS NOT NULL AND product_name IS NOT NULL")
    counted = named.groupBy("product_id", "transaction_date", "product_name").agg((-F.count(F.lit(1))).alias("less"))
    daily = counted.groupBy("product_id", "transaction_date").agg(F.min(F.struct("less", "product_name"))["product_name"].alias("product_name"))
    by_day = Window.partitionBy("product_id").orderBy("transaction_date")
    changes = daily.withColumn("__before", F.lag("product_name").over(by_day)).where("__before IS NULL OR __before != product_name")
    return changes.select(
        "product_id", "product_name", F.col("transaction_date").alias("valid_from"), F.date_sub(F.lead("transaction_date").over(by_day), 1).alias("valid_to")
    )


def monthly_totals_all_customers(facts: DataFrame) -> DataFrame:
    """Spend, tax, items, distinct transactions and active customers per calendar month."""
    return facts.groupBy(*_year_month()).agg(
        F.sum("price").cast(MONEY_SUM).alias("total_spent"),
        F.sum("tax").cast(MONEY_SUM).alias("total_tax"),
        F.sum("quantity").alias("total_items"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("active_customers"),
    )


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Per month of first purchase and number of months since: customers who bought, and their spend.

    Facts are summed to one row per customer and month first, so a window over a
    customer holds at most one row a month however many facts the customer has.
    """
    month = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    monthly = facts.where("transaction_date IS NOT NULL").groupBy("customer_id", month.alias("month")).agg(F.sum("price").alias("spent"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    by_age = (
        monthly.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(28,6)").alias("total_spent"))
    )
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return by_age.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since",
        whole.alias("cohort_customers"),
        "active_customers",
        "total_spent",
    )


def favourite_product_ties(quantities: DataFrame) -> DataFrame:
    """Customers whose largest product quantity is reached by two or more products.

    One aggregate finds each customer's top quantity; the products reaching it
    are gathered with a second aggregate over the (customer, product) rows, whose
    size is bounded by the number of distinct products a customer bought.
    """
    top = quantities.groupBy("customer_id").agg(F.max("total_quantity").alias("top_quantity"))
    at_top = quantities.join(top, on="customer_id").where(F.col("total_quantity") == F.col("top_quantity"))
    return (
        at_top.groupBy("customer_id", "top_quantity")
        .agg(F.count(F.lit(1)).alias("__n"), F.array_sort(F.collect_list("product_id")).alias("tied_products"))
        .where(F.col("__n") >= 2)
        .select(
            "customer_id",
            "top_quantity",
            "tied_products",
            F.col("tied_products")[0].alias("chosen_product_id"),
        )
    )


def monthly_lifetime_reconciliation(insights: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per customer: lifetime totals against the sums of its monthly groups."""
    sums = monthly.groupBy("customer_id").agg(
        F.sum("total_spent").cast("decimal(38,6)").alias("monthly_spent_sum"),
        F.sum("total_items").alias("monthly_items_sum"),
    )
    return (
        insights.select("customer_id", F.col("total_spent").alias("lifetime_spent"), F.col("total_items").alias("lifetime_items"))
        .join(sums, on="customer_id", how="left")
        .select(
            "customer_id",
            "lifetime_spent",
            "monthly_spent_sum",
            "lifetime_items",
            "monthly_items_sum",
            (
                F.coalesce(F.col("lifetime_spent") == F.col("monthly_spent_sum"), F.lit(False))
                & F.coalesce(F.col("lifetime_items") == F.col("monthly_items_sum"), F.lit(False))
            ).alias("matches"),
        )
    )


def products_bought_together(bought: DataFrame, share: Decimal = Decimal("0.01")) -> DataFrame:
    """Pairs of products that at least ``share`` of all customers bought both of, with their lift.

    ``bought`` is a stored table of distinct (customer_id, product_id). A pair can't have more
    buyers than either product, so only products with enough buyers are paired. There are at most
    as many of them as products in a mean customer's basket, divided by the share; so few are broadcast.
    """
    everyone = bought.select("customer_id").distinct().count()
    enough = F.lit(ceil(share * everyone))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(F.col("customers") >= enough)
    common = bought.join(F.broadcast(buyers), "product_id")
    a, b = (common.select("customer_id", F.col("product_id").alias(f"product_{x}"), F.col("customers").alias(f"customers_{x}")) for x in "ab")
    pairs = a.join(b, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b", "customers_a", "customers_b")
    both = pairs.agg(F.count("*").alias("customers_both")).where(F.col("customers_both") >= enough)
    lift = F.col("customers_both").cast("double") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
