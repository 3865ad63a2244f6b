"""Carts, visits, transfers and price windows on small made-up rows, against row-by-row versions."""

import datetime as dt
import random

from strata.plans.journeys import cart_outcomes, web_order_attribution
from strata.plans.stock import stock_positions, stock_transfer_plan

T = dt.datetime(2024, 6, 10, 12)
HOUR = dt.timedelta(hours=1)


def test_purchases_at_both_ends_settle_a_cart(spark):
    offsets = {1: 0, 2: 24, 3: 24.001, 4: -0.001, 5: 13, 6: None}
    rows = [(c, "s", "Add_to_cart", T) for c in offsets] + [(c, None, "PURCHASE", T + o * HOUR) for c, o in offsets.items() if o is not None]
    rows += [(7, "s", "add_to_cart", dt.datetime(2024, 6, 30)), (8, "s", "add_to_cart", dt.datetime(2024, 6, 30, 0, 0, 1)),
             (None, "s", "add_to_cart", T), (9, "s", "add_to_cart", None)]
    events = spark.createDataFrame(rows, "customer_id bigint, session_id string, event_type string, event_timestamp timestamp_ntz")
    customers = spark.createDataFrame([(1, "a@x"), (1, "b@x")], "customer_id bigint, email string")
    got = {r.customer_id: (r.outcome, r.customer_email) for r in cart_outcomes(events, customers, dt.datetime(2024, 7, 1)).collect()}
    left = ("abandoned", None)
    assert got == {1: ("bought", "b@x"), 2: ("bought", None), 3: left, 4: left, 5: ("bought", None), 6: left, 7: left, 8: ("open", None)}


def test_orders_of_a_busy_account_find_their_last_visit(spark):
    rng = random.Random(2)
    visits = [(i, 17, f"s{i}", T + dt.timedelta(minutes=rng.randrange(60 * 24 * 30)), f"/{i}", "PC") for i in range(600)]
    orders = [(i, 17, (T + dt.timedelta(days=i)).date(), 5) for i in range(-3, 45)] + [(99, 18, T.date(), 5)]
    got = {r.order_id: (r.visits, r.session_id, r.landing_url) for r in web_order_attribution(
        spark.createDataFrame(orders, "order_id bigint, customer_id bigint, order_date date, amount int"),
        spark.createDataFrame(visits, "event_id bigint, customer_id bigint, session_id string, event_timestamp timestamp_ntz, page_url string, device_type string"),
    ).collect()}
    for order_id, customer, day, _ in orders:
        near = [(v[3], v[2], v[4]) for v in visits if customer == v[1] and 0 <= (day - v[3].date()).days <= 7]
        assert got[order_id] == ((len(near), *max(near)[1:]) if near else (0, None, None))


def transfers(positions):
    """Serve one need after the other from the surpluses, unit counts and all."""
    out = []
    for product in {p.product_id for p in positions}:
        own = [p for p in positions if p.product_id == product]
        stock = [[p.store_id, p.surplus] for p in sorted(own, key=lambda p: (-p.surplus, p.store_id)) if p.surplus]
        for p in sorted(own, key=lambda p: (-p.need, p.store_id)):
            need = p.need
            while need and stock:
                units = min(need, stock[0][1])
                out.append((product, stock[0][0], p.store_id, units))
                need, stock[0][1] = need - units, stock[0][1] - units
                if not stock[0][1]:
                    stock.pop(0)
    return sorted(out)


def test_transfers_match_serving_needs_in_turn(spark):
    rng = random.Random(5)
    rows = [(p, s, rng.choice([None, -4, 0, 3, 10, 40, 90]), rng.choice([None, 5, 10, 20]), rng.choice([0, 5, 10])) for p in range(40) for s in range(12)]
    rows += rows[:30] + [(None, 1, 0, 5, 5), (1, None, 0, 5, 5)]
    inventory = spark.createDataFrame(rows, "product_id bigint, store_id bigint, quantity_on_hand int, reorder_point int, reorder_quantity int")
    positions = stock_positions(inventory).collect()
    got = stock_transfer_plan(inventory).collect()
    assert sorted(map(tuple, got)) == transfers(positions) and got
    for p in {p.product_id for p in positions}:
        own = [x for x in positions if x.product_id == p]
        assert sum(r.units for r in got if r.product_id == p) == min(sum(x.need for x in own), sum(x.surplus for x in own))
