"""Commerce analytics over orders, order lines, payments and customers.

Most jobs start from *valid orders* (id, customer and date present, a
positive amount, one row per order id) and their *lines* (distinct raw line
rows of those orders, with ``net = quantity * unit_price - discount``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import DEFAULT_AS_OF, date_literal
from strata.functions.numeric import conform, exact_ratio, flag, pct_r2, ratio_r2, zero_if_null
from strata.operators.enrich import key_exists, splittable
from strata.operators.ranking import global_order
from strata.operators.sessions import with_neighbours
from strata.plans.silver import category_group, is_successful, silver_customers, valid_order
from strata.sources.raw import read_raw
from strata.sources.store import ensure_checkpoint_dir


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Raw orders passing validity, one row per order id."""
    return orders.filter(valid_order(orders)).select("order_id", "customer_id", "order_date", "amount").dropDuplicates(["order_id"])


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct line rows of valid orders with the order's customer and date and the line's net."""
    lines = items.distinct().join(orders.select("order_id", "customer_id", "order_date"), "order_id", "inner")
    net = F.col("quantity") * F.col("unit_price") - F.col("discount")
    return lines.withColumn("net", net)


def valid_orders_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_orders(read_raw(spark, data_dir, "orders"))


def valid_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(read_raw(spark, data_dir, "order_items"), valid_orders_of(spark, data_dir))


def customer_order_stats(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumn("days_since_last_order", F.datediff(date_literal(as_of), F.col("last_order_date")))


# ---------------------------------------------------------------- customers


def rfm_score(c: Column, n: Column) -> Column:
    """min(5, 1 + floor(5 * c / n)) for c customers strictly below and n customers."""
    return F.least(F.lit(5), F.lit(1) + F.floor(F.lit(5) * c / n)).cast("int")


def worse_values(stats: DataFrame, column: str, worst_first: Column) -> DataFrame:
    """The score of each distinct value of ``column``, from the number of customers with a worse one."""
    values = stats.groupBy(column).agg(F.count(F.lit(1)).alias("_customers"))
    ordered = global_order(values, [worst_first], running_sum=(F.col("_customers"), "_worse"), total_sum="_all")
    return ordered.select(column, rfm_score(F.col("_worse"), F.col("_all")).alias(f"_{column}_score"))


def customer_rfm_segments(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per ordering customer, and the RFM cell.

    A score counts the customers with a strictly worse value. Customers are
    counted per value first and only the distinct values are put in order, so
    it does not matter how many customers share one, such as a single order.
    The totals are stored once for the three scores and the result.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    stats = customer_order_stats(orders, as_of).select(
        "customer_id", F.col("days_since_last_order").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary")).checkpoint()
    scored = stats
    for column, order in (("recency_days", F.desc), ("frequency", F.asc), ("monetary", F.asc)):
        scored = scored.join(splittable(worse_values(stats, column, order(column))), column)
    scored = scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        F.col("_recency_days_score").alias("r_score"), F.col("_frequency_score").alias("f_score"),
        F.col("_monetary_score").alias("m_score"))
    out = scored.withColumn("rfm_cell", F.concat(
        F.lit("R"), F.col("r_score").cast("string"), F.lit("F"), F.col("f_score").cast("string"),
        F.lit("M"), F.col("m_score").cast("string")))
    return conform(out, "customer_id bigint, recency_days int, frequency bigint, monetary decimal(28,2), "
                        "r_score int, f_score int, m_score int, rfm_cell string")


def customer_rfm_segments_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_rfm_segments(valid_orders_of(spark, data_dir), as_of)


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first-order month and months since: cohort size, active customers and retention."""
    active = orders.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = active.join(cohort, "customer_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customer_id")
    counts = activity.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    out = counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        pct_r2(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))
    return conform(out, "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, "
                        "retention_pct decimal(38,2)")


def customer_value_cohorts(orders: DataFrame) -> DataFrame:
    """Mean cumulative revenue per customer by months since the first order, per monthly cohort.

    Every cohort member counts in every month up to the last month with any
    valid order, including months in which the member did not order, so the
    curve shows how value accrues per acquired customer.
    """
    tagged = orders.select("customer_id", month_start(F.col("order_date")).alias("month"), "amount")
    cohort = tagged.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    monthly = tagged.groupBy("customer_id", "month").agg(F.sum("amount").alias("_spend"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # One row per cohort and month: bounded by the calendar, so the grid and its windows stay small.
    spend = monthly.join(cohort, "customer_id").groupBy("cohort_month", "month").agg(F.sum("_spend").alias("_rev"))
    spend = spend.withColumn("_last", F.max("month").over(Window.partitionBy()))
    grid = spend.groupBy("cohort_month").agg(F.max("_last").alias("_last")).select(
        "cohort_month", F.explode(F.sequence("cohort_month", "_last", F.expr("interval 1 month"))).alias("month"))
    filled = grid.join(spend.drop("_last"), ["cohort_month", "month"], "left").join(sizes, "cohort_month")
    w = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        zero_if_null(F.col("_rev")).alias("revenue"),
        F.sum(zero_if_null(F.col("_rev"))).over(w).alias("cumulative_revenue"),
    ).withColumn("value_per_customer", ratio_r2(F.col("cumulative_revenue"), F.col("cohort_size")))
    return conform(out, "cohort_month date, months_since int, cohort_size bigint, revenue decimal(28,2), "
                        "cumulative_revenue decimal(38,2), value_per_customer decimal(38,2)")


def customer_value_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value_cohorts(valid_orders_of(spark, data_dir))


def monthly_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_cohort_retention(valid_orders_of(spark, data_dir))


def customer_lifetime_orders_gap(orders: DataFrame) -> DataFrame:
    """Days between consecutive orders of each customer, with the median gap of the first-order month.

    Customers are ordered in monthly chunks, so one with very many orders is
    spread over tasks. The median comes from counts per cohort and gap.
    """
    cohorts = orders.groupBy("customer_id").agg(month_start(F.min("order_date")).alias("cohort_month"))
    placed = with_neighbours(orders.select("order_id", "customer_id", "order_date"), ["customer_id"], ["order_date", "order_id"],
                             month_start(F.col("order_date")), ["order_date"])
    gaps = placed.filter(F.col("_prev_order_date").isNotNull()).select(
        "order_id", "customer_id", F.col("_prev_order_date").alias("previous_order_date"), "order_date",
        F.datediff("order_date", "_prev_order_date").alias("gap_days")).join(splittable(cohorts), "customer_id")
    counts = gaps.groupBy("cohort_month", "gap_days").agg(F.count(F.lit(1)).alias("_n"))
    medians = counts.groupBy("cohort_month").agg(F.percentile("gap_days", 0.5, F.col("_n")).alias("cohort_median_gap"))
    return conform(gaps.join(splittable(medians), "cohort_month"), "order_id bigint, customer_id bigint, cohort_month date, "
                   "previous_order_date date, order_date date, gap_days int, cohort_median_gap decimal(11,1)")


def customer_lifetime_orders_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_orders_gap(valid_orders_of(spark, data_dir))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Per order date: first-time versus returning customers and their revenue."""
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    per_day = orders.groupBy("order_date", "customer_id").agg(F.sum("amount").alias("_amount"))
    tagged = per_day.join(first, "customer_id").withColumn("_new", F.col("_first") == F.col("order_date"))
    out = tagged.groupBy("order_date").agg(
        F.count(F.when(F.col("_new"), F.lit(1))).alias("new_customers"),
        F.count(F.when(~F.col("_new"), F.lit(1))).alias("returning_customers"),
        zero_if_null(F.sum(F.when(F.col("_new"), F.col("_amount")))).alias("new_revenue"),
        zero_if_null(F.sum(F.when(~F.col("_new"), F.col("_amount")))).alias("returning_revenue"),
    )
    return conform(out, "order_date date, new_customers bigint, returning_customers bigint, "
                        "new_revenue decimal(28,2), returning_revenue decimal(28,2)")


def new_vs_returning_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning_daily(valid_orders_of(spark, data_dir))


def churn_risk_customers(orders: DataFrame, as_of: dt.date = DEFAULT_AS_OF, low: int = 91, high: int = 365) -> DataFrame:
    """Repeat customers whose last order is between ``low`` and ``high`` days old."""
    stats = customer_order_stats(orders, as_of)
    out = stats.filter((F.col("orders") >= 2) & F.col("days_since_last_order").between(low, high))
    return conform(out, "customer_id bigint, orders bigint, revenue decimal(28,2), first_order_date date, "
                        "last_order_date date, days_since_last_order int")


def churn_risk_customers_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return churn_risk_customers(valid_orders_of(spark, data_dir), as_of)


def email_domain_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per email domain of silver customers: customers, recent sign-ups, buyers and their revenue."""
    ids = customers.groupBy("customer_id").agg(F.max(F.col("is_active").cast("int")).alias("_active"))
    spend = orders.groupBy("customer_id").agg(F.sum("amount").alias("_revenue"))
    pairs = customers.select("customer_id", "email_domain").distinct()
    joined = pairs.join(ids, "customer_id", "left").join(spend, "customer_id", "left")
    out = joined.groupBy("email_domain").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_active") == 1, F.lit(1))).alias("active_customers"),
        F.count(F.col("_revenue")).alias("buyers"),
        zero_if_null(F.sum("_revenue")).alias("revenue"),
    )
    return conform(out, "email_domain string, customers bigint, active_customers bigint, buyers bigint, revenue decimal(28,2)")


def email_domain_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = silver_customers(read_raw(spark, data_dir, "customers"))
    return email_domain_summary(customers, valid_orders_of(spark, data_dir))


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Emails (trimmed, lower-cased) carried by two or more customer ids."""
    norm = customers.filter(F.col("email").isNotNull()).select(
        F.lower(F.trim("email")).alias("email"), "customer_id", "created_at")
    # Reduce to one row per (email, id) before grouping, so each group holds only distinct ids.
    per_id = norm.groupBy("email", "customer_id").agg(F.min("created_at").alias("_created"))
    grouped = per_id.groupBy("email").agg(
        F.count(F.col("customer_id")).alias("customer_count"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.min("_created").alias("earliest_created_at"),
    )
    out = grouped.filter(F.col("customer_count") >= 2)
    return conform(out, "email string, customer_count bigint, customer_ids array<bigint>, earliest_created_at date")


def duplicate_customer_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_customer_emails(read_raw(spark, data_dir, "customers"))


# ---------------------------------------------------------------- products and lines


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue products of each cleaned category (a top-k report)."""
    catalog = products.select("product_id", F.upper(F.trim("category")).alias("category")).dropDuplicates(["product_id"])
    sales = lines.groupBy("product_id").agg(F.sum("net").alias("revenue"), F.sum("quantity").alias("units"))
    ranked = sales.join(catalog, "product_id", "inner").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category").orderBy(
            F.col("revenue").desc_nulls_last(), F.col("product_id").asc())))
    out = ranked.filter(F.col("rank") <= k)
    return conform(out, "category string, rank int, product_id bigint, revenue decimal(38,2), units bigint")


def top_products_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_per_category(valid_order_lines(spark, data_dir), read_raw(spark, data_dir, "products"))


def lines_with_group(lines: DataFrame, products: DataFrame) -> DataFrame:
    groups = products.select("product_id", category_group(F.col("category")).alias("category_group")).dropDuplicates(["product_id"])
    return lines.join(splittable(groups), "product_id", "left")


def revenue_rollup_category_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue by (category group, month) with category subtotals and a grand total."""
    tagged = lines_with_group(lines, products).withColumn("month", month_start(F.col("order_date")))
    rolled = tagged.rollup("category_group", "month").agg(
        F.sum("net").alias("revenue"), F.count(F.lit(1)).alias("line_count"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "category").otherwise("total")
    out = rolled.withColumn("level", level)
    return conform(out, "level string, category_group string, month date, revenue decimal(38,2), line_count bigint")


def revenue_rollup_category_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_rollup_category_month(valid_order_lines(spark, data_dir), read_raw(spark, data_dir, "products"))


def category_monthly_revenue_growth(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category group on a gap-free month grid with MoM and YoY growth."""
    months = lines.withColumn("month", month_start(F.col("order_date")))
    groups = products.select("product_id", category_group(F.col("category")).alias("category_group"))
    # Lines of unknown products get a null group: they still extend the calendar to the last month.
    revenue = months.join(splittable(groups.dropDuplicates(["product_id"])), "product_id", "left").groupBy(
        "category_group", "month").agg(F.sum("net").alias("_rev"))
    # One row per group and month: bounded by the calendar, so whole-table windows are cheap here.
    revenue = revenue.withColumn("_last", F.max("month").over(Window.partitionBy()))
    grid = revenue.filter(F.col("category_group").isNotNull()).groupBy("category_group").agg(
        F.min("month").alias("_first"), F.max("_last").alias("_last")
    ).select("category_group", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    revenue = revenue.filter(F.col("category_group").isNotNull()).drop("_last")
    filled = grid.join(revenue, ["category_group", "month"], "left").withColumn("revenue", zero_if_null(F.col("_rev")))
    w = Window.partitionBy("category_group").orderBy("month")
    prev_m = F.lag("revenue", 1).over(w)
    prev_y = F.lag("revenue", 12).over(w)
    with_prev = filled.select(
        "category_group", "month", "revenue",
        zero_if_null(prev_m).alias("prev_month_revenue"), zero_if_null(prev_y).alias("prev_year_revenue"))
    pm, py, rev = F.col("prev_month_revenue"), F.col("prev_year_revenue"), F.col("revenue")
    out = with_prev.select(
        "*",
        F.when(pm > 0, pct_r2(rev - pm, pm)).alias("mom_growth_pct"),
        F.when(py > 0, pct_r2(rev - py, py)).alias("yoy_growth_pct"),
    )
    return conform(out, "category_group string, month date, revenue decimal(38,2), prev_month_revenue decimal(38,2), "
                        "prev_year_revenue decimal(38,2), mom_growth_pct decimal(38,2), yoy_growth_pct decimal(38,2)")


def category_monthly_revenue_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_monthly_revenue_growth(valid_order_lines(spark, data_dir), read_raw(spark, data_dir, "products"))


def product_abc_classification(lines: DataFrame, products: DataFrame) -> DataFrame:
    """A/B/C class per catalog product by its place in cumulative positive revenue (80% / 95%)."""
    sales = lines.groupBy("product_id").agg(F.sum("net").alias("_rev"))
    catalog = products.select("product_id").distinct()
    revenue = catalog.join(sales, "product_id", "left").select(
        "product_id", zero_if_null(F.col("_rev")).alias("revenue"))
    positive = F.greatest(F.col("revenue"), F.lit(0))
    ordered = global_order(
        revenue, [F.col("revenue").desc(), F.col("product_id").asc()],
        row_number="revenue_rank", running_sum=(positive, "_before"), total_sum="_total")
    before, total, rev = F.col("_before"), F.col("_total"), F.col("revenue")
    abc = (F.when((rev > 0) & (before < total * F.lit(0.80).cast("decimal(3,2)")), "A")
           .when((rev > 0) & (before < total * F.lit(0.95).cast("decimal(3,2)")), "B")
           .otherwise("C"))
    share = F.when(total > 0, F.try_divide(before + F.greatest(rev, F.lit(0)), total).cast("double"))
    out = ordered.select("product_id", "revenue", "revenue_rank", share.alias("cumulative_share"), abc.alias("abc_class"))
    return conform(out, "product_id bigint, revenue decimal(38,2), revenue_rank bigint, cumulative_share double, abc_class string")


def product_abc_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_abc_classification(valid_order_lines(spark, data_dir), read_raw(spark, data_dir, "products"))


def product_days_of_cover(
    products: DataFrame, inventory: DataFrame, lines: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Units on hand over the recent daily sales rate, per catalog product."""
    on_hand = inventory.distinct().groupBy("product_id").agg(
        F.sum(F.greatest(F.coalesce(F.col("quantity_on_hand"), F.lit(0)), F.lit(0))).alias("_on_hand"))
    start, end = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    recent = lines.filter(F.col("order_date").between(date_literal(start), date_literal(end)))
    units = recent.groupBy("product_id").agg(F.sum("quantity").alias("_units"))
    joined = products.select("product_id").distinct().join(on_hand, "product_id", "left").join(units, "product_id", "left")
    u = zero_if_null(F.col("_units"))
    rate = exact_ratio(u, F.lit(days), 6)
    out = joined.select(
        "product_id",
        zero_if_null(F.col("_on_hand")).alias("on_hand"),
        u.alias("units_30d"),
        rate.alias("daily_rate"),
        F.when(u > 0, ratio_r2(zero_if_null(F.col("_on_hand")), rate)).alias("days_of_cover"),
    )
    return conform(out, "product_id bigint, on_hand bigint, units_30d bigint, daily_rate decimal(38,6), days_of_cover decimal(38,2)")


def product_days_of_cover_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return product_days_of_cover(
        read_raw(spark, data_dir, "products"), read_raw(spark, data_dir, "inventory"), valid_order_lines(spark, data_dir), as_of)


def basket_pair_counts(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with support, confidence and lift.

    Products in fewer than ``min_orders`` baskets cannot be part of such a
    pair, so they are dropped from the baskets before the pairs are formed.
    """
    baskets = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    n_baskets = baskets.select("order_id").distinct().count()
    frequent = baskets.join(splittable(per_product.filter(F.col("orders") >= min_orders).select("product_id")), "product_id", "left_semi")
    a, b = frequent.alias("a"), frequent.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.product_id") < F.col("b.product_id"))).select(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")).filter(
        F.col("pair_orders") >= min_orders)
    pa = per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    pb = per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    joined = counted.join(pa, "product_a").join(pb, "product_b")
    n = F.lit(float(n_baskets))
    support = F.col("pair_orders") / n
    out = joined.select(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b",
        support.alias("support"),
        (F.col("pair_orders") / F.col("orders_a")).alias("confidence_a_b"),
        (F.col("pair_orders") / F.col("orders_b")).alias("confidence_b_a"),
        (support * n * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
    return conform(out, "product_a bigint, product_b bigint, pair_orders bigint, orders_a bigint, orders_b bigint, "
                        "support double, confidence_a_b double, confidence_b_a double, lift double")


def basket_pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_pair_counts(valid_order_lines(spark, data_dir))


# ---------------------------------------------------------------- reconciliation and payments


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid orders with lines: amount versus the sum of line nets, flagged when they differ."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("net").isNull(), F.lit(1))).alias("null_net_lines"),
        F.sum("net").alias("lines_net_total"),
    )
    joined = orders.join(per_order, "order_id", "inner")
    diff = F.col("amount") - F.col("lines_net_total")
    out = joined.select(
        "order_id", "amount", "line_count", "null_net_lines", "lines_net_total", diff.alias("difference"),
        F.coalesce(F.abs(diff) > F.lit(0.01).cast("decimal(3,2)"), F.lit(True)).alias("is_mismatch"),
    )
    return conform(out, "order_id bigint, amount decimal(18,2), line_count bigint, null_net_lines bigint, "
                        "lines_net_total decimal(38,2), difference decimal(38,2), is_mismatch boolean")


def order_line_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = valid_orders_of(spark, data_dir)
    return order_line_reconciliation(orders, order_lines(read_raw(spark, data_dir, "order_items"), orders))


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each valid order against its successful payments: paid, underpaid, overpaid or unpaid."""
    ok = is_successful(F.col("payment_status"))
    per_order = payments.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count(F.when(ok, F.lit(1))).alias("successful_count"),
        F.sum(F.when(ok, F.col("transaction_amount"))).alias("_paid"),
    )
    joined = orders.join(per_order, "order_id", "left")
    paid = zero_if_null(F.col("_paid"))
    diff = paid - F.col("amount")
    succ = zero_if_null(F.col("successful_count"))
    status = (F.when(succ == 0, "unpaid").when(diff == 0, "paid").when(diff < 0, "underpaid").otherwise("overpaid"))
    out = joined.select(
        "order_id", "amount", zero_if_null(F.col("payment_count")).alias("payment_count"),
        succ.alias("successful_count"), paid.alias("paid_amount"), diff.alias("difference"), status.alias("status"))
    return conform(out, "order_id bigint, amount decimal(18,2), payment_count bigint, successful_count bigint, "
                        "paid_amount decimal(28,2), difference decimal(29,2), status string")


def order_payment_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_payment_reconciliation(valid_orders_of(spark, data_dir), read_raw(spark, data_dir, "payments"))


def suspicious_payment_report(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct payments breaking at least one suspicion rule, with every rule broken."""
    amount, fee = F.col("transaction_amount"), F.col("processing_fee")
    reasons = F.array_compact(F.array(
        F.when(flag(fee * 10 > amount), F.lit("high_fee")),
        F.when(flag((F.lower(F.col("payment_status")) == "failed") & (amount > 1000)), F.lit("large_failed")),
        F.when(F.col("gateway").isNull() | (F.trim(F.col("gateway")) == ""), F.lit("missing_gateway")),
    ))
    listed = payments.distinct().withColumn("reasons", reasons).filter(F.size("reasons") > 0)
    out = key_exists(listed, orders, "order_id", "order_exists")
    return conform(out, "payment_id bigint, order_id bigint, payment_method string, transaction_amount decimal(18,2), "
                        "processing_fee decimal(18,2), reasons array<string>, order_exists boolean")


def suspicious_payment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suspicious_payment_report(read_raw(spark, data_dir, "payments"), read_raw(spark, data_dir, "orders"))


def daily_revenue_moving_average(orders: DataFrame) -> DataFrame:
    """Daily revenue on a gap-free calendar with a 7-day rolling sum and mean and a running total.

    The calendar has one row per day between the first and last order, so
    the ordered windows run over a table bounded by the date span.
    """
    daily = orders.groupBy("order_date").agg(F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    span = orders.agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi")).filter(F.col("_lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("order_date"))
    filled = calendar.join(daily, "order_date", "left").select(
        "order_date", zero_if_null(F.col("_rev")).alias("revenue"), zero_if_null(F.col("_n")).alias("orders"))
    w = Window.orderBy("order_date")
    out = filled.select(
        "order_date", "revenue", "orders",
        F.sum("revenue").over(w.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_revenue"),
    ).withColumn("avg_7d", ratio_r2(F.col("revenue_7d"), F.lit(7)))
    return conform(out, "order_date date, revenue decimal(28,2), orders bigint, revenue_7d decimal(38,2), "
                        "avg_7d decimal(38,2), cumulative_revenue decimal(38,2)")


def daily_revenue_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_moving_average(valid_orders_of(spark, data_dir))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of valid orders: the draw is a hash of (seed, order id)."""
    draw = F.xxhash64(F.lit(seed), F.col("order_id")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    out = orders.filter(draw < fraction).withColumn("month", month_start(F.col("order_date")))
    return conform(out, "order_id bigint, customer_id bigint, order_date date, amount decimal(18,2), month date")


def stratified_order_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_order_sample(valid_orders_of(spark, data_dir))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per month (values are real orders)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    return conform(out, "month date, orders bigint, p50 decimal(18,2), p90 decimal(18,2), p99 decimal(18,2)")


def approx_order_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_value_quantiles(valid_orders_of(spark, data_dir))


def store_inventory_rank(stores: DataFrame) -> DataFrame:
    """Stores ranked by total inventory value within their region, with their share of the region."""
    w = Window.partitionBy("region")
    out = stores.select(
        "store_id", "region", "total_inventory_value",
        F.dense_rank().over(w.orderBy(F.col("total_inventory_value").desc())).alias("region_rank"),
        pct_r2(F.col("total_inventory_value"), F.sum("total_inventory_value").over(w)).alias("share_of_region_pct"),
    )
    return conform(out, "store_id bigint, region string, total_inventory_value decimal(38,2), region_rank int, "
                        "share_of_region_pct decimal(38,2)")


def store_inventory_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from strata.plans.gold import gold_store_performance
    from strata.plans.silver import Silver

    s = Silver(spark, data_dir)
    return store_inventory_rank(gold_store_performance(s.stores(), s.inventory(), s.clock))


def payment_retry_chains(payments: DataFrame) -> DataFrame:
    """Each order's payment attempts in processing order, marking retries after failures.

    Per distinct payment with an order and a processing time: its attempt
    number within the order, whether it follows an unsuccessful attempt,
    the order's attempt count, whether any attempt succeeded and the status
    of the order's last attempt. Orders are cut into daily chunks, so an
    order with very many attempts is still numbered in parallel.
    """
    from strata.operators.ranking import sequence_within
    from strata.operators.sessions import with_neighbours

    ok = is_successful(F.col("payment_status"))
    base = payments.distinct().filter(F.col("order_id").isNotNull() & F.col("processed_at").isNotNull() &
                                      F.col("payment_id").isNotNull()).select(
        "order_id", "payment_id", "processed_at", "payment_status", ok.alias("is_successful"))
    order = [F.col("processed_at").asc(), F.col("payment_id").asc()]
    chunk = F.datediff(F.to_date("processed_at"), F.lit("1970-01-01").cast("date"))
    numbered = sequence_within(base, ["order_id"], order, "attempt_number", chunk=chunk)
    linked = with_neighbours(numbered, ["order_id"], ["processed_at", "payment_id"], chunk, ["is_successful"]).drop("_chunk")
    per_order = base.groupBy(F.col("order_id").alias("_o")).agg(
        F.count(F.lit(1)).alias("order_attempts"),
        F.max(F.col("is_successful").cast("int")).alias("_any_ok"),
        F.max_by(F.lower(F.trim("payment_status")), F.struct("processed_at", "payment_id")).alias("final_status"),
    )
    joined = linked.join(per_order, F.col("order_id") == F.col("_o"))
    out = joined.select(
        "order_id", "payment_id", "attempt_number", "processed_at",
        F.lower(F.trim("payment_status")).alias("status"), "is_successful",
        F.coalesce(~F.col("_prev_is_successful"), F.lit(False)).alias("after_failure"),
        "order_attempts", (F.col("_any_ok") == 1).alias("order_paid"), "final_status",
    )
    return conform(out, "order_id bigint, payment_id bigint, attempt_number int, processed_at timestamp_ntz, "
                        "status string, is_successful boolean, after_failure boolean, order_attempts bigint, "
                        "order_paid boolean, final_status string")


def payment_retry_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_retry_chains(read_raw(spark, data_dir, "payments"))
