"""Cleaning expressions, rounding and label rules on rows built here (including odd ones)."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from strata.functions.numeric import guarded_pct, pct_r2
from strata.functions.text import title_case, url_domain
from strata.plans.silver import category_group, device_category, payment_method, price_tier, store_age_category


def one_col(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    got = one_col(spark, ["o'varn-lin", "  hello WORLD  ", "\tjosé ÖZIL 2ND-floor", None, "", "a.b"], title_case)
    assert got == ["O'Varn-Lin", "  Hello World  ", "\tJosé Özil 2nd-Floor", None, "", "A.B"]


def test_url_domain(spark):
    urls = ["/home", "https://shop.example/p/1", "http://m.example:8080/cart", "shop.example/x", None, "HTTP://x.y/z"]
    assert one_col(spark, urls, url_domain) == ["", "shop.example", "m.example:8080", "shop.example", None, "HTTP:"]


def test_labels(spark):
    assert one_col(spark, [" cc ", "CC", "CreditCard", "DC", "ApplePay", "gift card", None], payment_method) == [
        "cc", "credit_card", "credit_card", "debit_card", "apple_pay", "gift card", None]
    assert one_col(spark, ["Electronics", " Media ", "home & garden", None], category_group) == [
        "Tech & Office", "Other", "Home & Living", "Other"]
    assert one_col(spark, ["Mobile", "smartphone", "PC", "tv", None], device_category) == [
        "Mobile", "Mobile", "Desktop", "Other", "Other"]


def test_thresholds(spark):
    prices = ["19.99", "20.00", "75.00", "75.01", None]
    got = one_col(spark, prices, lambda c: price_tier(c.cast("decimal(18,2)")))
    assert got == ["Budget", "Mid", "Mid", "Premium", "Unknown"]
    ages = [0, 364, 365, 1095, 1096, None]
    assert one_col(spark, ages, store_age_category, "v int") == ["New", "New", "Established", "Established", "Mature", "Unknown"]


def exact_pct(n: Decimal, d: Decimal) -> Decimal:
    return (n * 100 / d).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if d else None


def test_pct_rounding_is_exact(spark):
    rng = random.Random(7)
    rows = [(Decimal(rng.randint(-10**7, 10**7)) / 100, Decimal(rng.randint(1, 10**7)) / 100) for _ in range(3000)]
    # Ties at the rounding digit, positive and negative.
    rows += [(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("0.01"), Decimal("8.00")),
             (Decimal("49999.99"), Decimal("10000000.00")), (Decimal("5"), Decimal("0"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(pct_r2(F.col("n"), F.col("d"))).collect()]
    assert got == [exact_pct(n, d) for n, d in rows]


def test_guarded_pct(spark):
    df = spark.createDataFrame([(None, 10), (5, 0), (5, None), (1, 3)], "n int, d int")
    got = [r[0] for r in df.select(guarded_pct(F.col("n"), F.col("d"))).collect()]
    assert got == [None, Decimal("0"), Decimal("0"), Decimal("33.33")]


def test_round_ratio_matches_decimal_for_any_scale(spark):
    from decimal import getcontext

    from strata.functions.numeric import round_ratio

    getcontext().prec = 60
    rng = random.Random(13)
    rows = []
    for _ in range(2000):
        ns, ds = rng.randint(0, 6), rng.randint(0, 6)
        n = Decimal(rng.randint(-10**12, 10**12)).scaleb(-ns)
        d = Decimal(rng.randint(-10**9, 10**9)).scaleb(-ds)
        rows.append((str(n), str(d)))
    rows += [("1", "8"), ("-1", "8"), ("0.5", "1"), ("-0.5", "1"), ("1", "0"), ("123.456789", "1.466667")]
    df = spark.createDataFrame(rows, "n string, d string").select(
        F.col("n").cast("decimal(24,6)").alias("n"), F.col("d").cast("decimal(24,6)").alias("d"))
    for factor, places in ((1, 2), (100, 2), (1, 6), (1, 1)):
        got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), factor, places)).collect()]
        want = [None if Decimal(d) == 0 else (Decimal(n) * factor / Decimal(d)).quantize(
            Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP) for n, d in rows]
        assert got == want
