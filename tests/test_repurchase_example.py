"""One small store, worked out by hand from refund to repurchase figures. All rows are made up for the test."""

from decimal import Decimal

import pytest

from builders import d, money, table, ts, write_tables
from retail_lens.plans import returns

DISTRIBUTION_CENTRE, UPTOWN, NAMELESS = 1, 10, 12


def attr(order, line, day, **more):
    row = {"order_id": order, "line_items_id": line, "order_date": d(day), "order_processed_date_pst": d(day), "gift_card": False}
    return row | more


def fact(order, line, gross, discount=0, duty=0, **more):
    row = {"order_id": order, "line_items_id": line, "gross_sales_usd": money(gross), "total_discounts_usd": money(discount)}
    row |= {"line_item_duties_usd": None if duty is None else money(duty), "is_item_gwp_adj": False, "is_lion_discount_applied": False}
    return row | more


def refund(order, line, store, amount, version=1):
    return {"order_id": order, "refund_line_item_id": line, "location_id": store, "latest_refund_line_item_id": version,
            "agg_subtotal": None if amount is None else money(amount)}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    back = {"refund_date_pst": ts("2024-07-01T18:30")}
    attrs = [
        # Online orders: 100 to 107 came back.
        attr(100, 1, "2024-06-20", **back), attr(100, 2, "2024-06-20", **back), attr(101, 3, "2024-06-21", **back),
        attr(102, 4, "2024-06-20", **back), attr(103, 5, "2024-06-20", **back), attr(104, 6, "2024-06-20", **back),
        attr(105, 7, "2024-05-28", **back), attr(106, 8, "2024-06-20", **back), attr(107, 9, "2024-06-20", **back),
        # Store orders.
        attr(200, 21, "2024-07-01"), attr(200, 22, "2024-07-03"), attr(200, 23, "2024-07-01", gift_card=True),
        attr(201, 24, "2024-07-16"), attr(202, 25, "2024-07-17"), attr(203, 26, "2024-07-01"),
    ]
    facts = [
        fact(100, 1, 50, rate=Decimal("0.5")), fact(100, 2, 50), fact(101, 3, 50), fact(102, 4, 50), fact(103, 5, 50),
        fact(104, 6, 50), fact(105, 7, 50), fact(106, 8, 50), fact(107, 9, 50),
        fact(200, 21, 30, discount=5, duty=1), fact(200, 22, 40, duty=None), fact(200, 23, 100),
        fact(201, 24, 19.99), fact(202, 25, 500), fact(203, 26, 9, is_item_gwp_adj=True),
    ]
    refunds = [
        refund(100, 1, UPTOWN, 20), refund(100, 1, UPTOWN, 20),  # delivered twice: the line stands twice
        refund(100, 1, UPTOWN, 7, version=2),                     # an older version
        refund(100, 2, UPTOWN, 8),                                # no rate: taken as 1
        refund(101, 3, UPTOWN, 5),
        refund(102, 4, DISTRIBUTION_CENTRE, 5),
        refund(103, 5, NAMELESS, 5),
        refund(104, 6, UPTOWN, None),                             # no amount
        refund(105, 7, UPTOWN, 5),                                # ordered a day too early
        refund(106, 8, UPTOWN, 5),                                # not an online order
        refund(107, 9, UPTOWN, 5),                                # another customer, who buys nothing
    ]
    owner = {order: 7 for order in range(100, 106)} | {106: 7, 107: 8}
    headers = [{"order_id": o, "customer_id": 7, "location_id": UPTOWN} for o in (200, 201, 202, 203)]
    omni = [{"order_id": o, "customer_id": c, "digital_vs_retail": "retail" if o == 106 else "digital"} for o, c in owner.items()]
    tables = {
        "line_attrs": attrs, "line_facts": facts, "refund_lines": refunds, "order_headers": headers, "omni_lines": omni * 2,
        "locations": [
            {"location_id": DISTRIBUTION_CENTRE, "name": "Distribution Center"}, {"location_id": UPTOWN, "name": "Downtown"},
            {"location_id": UPTOWN, "name": "Uptown"}, {"location_id": NAMELESS, "name": None},
        ],
    }
    folder = str(tmp_path_factory.mktemp("warehouse"))
    return write_tables(spark, folder, {name: table(spark, name, rows) for name, rows in tables.items()})


def test_store_returns(spark, warehouse):
    found = sorted(tuple(r) for r in returns.store_returns_job(spark, warehouse).collect())
    day = d("2024-07-01")
    assert found == [
        (100, 7, "digital", UPTOWN, "Uptown", day, Decimal(8)),
        (100, 7, "digital", UPTOWN, "Uptown", day, Decimal(10)),
        (100, 7, "digital", UPTOWN, "Uptown", day, Decimal(10)),
        (101, 7, "digital", UPTOWN, "Uptown", day, Decimal(5)),
        (107, 8, "digital", UPTOWN, "Uptown", day, Decimal(5)),
    ]


def test_purchases_on_the_day_of_the_return(spark, warehouse):
    day = d("2024-07-01")
    lines = {tuple(r) for r in returns.same_day_repurchase_lines_job(spark, warehouse).collect()}
    # The order has a line of that day, so its later line counts too; gift cards don't.
    assert lines == {(7, UPTOWN, day, 200, 21), (7, UPTOWN, day, 200, 22), (7, UPTOWN, day, 203, 26)}
    revenue = {tuple(r) for r in returns.same_day_repurchase_revenue_job(spark, warehouse).collect()}
    # 30 - 5 - 1, and 0 for the line whose duty is missing; the order of nothing but a gift has no revenue row.
    assert revenue == {(7, UPTOWN, day, 200, money(24))}
    # Two orders came back on that visit, so the figure counts the revenue twice.
    assert tuple(returns.repurchase_same_day_job(spark, warehouse).first()) == (2, 1, money(48), money(48), money(50))


def test_purchases_within_fifteen_days(spark, warehouse):
    revenue = {tuple(r) for r in returns.window_repurchase_revenue_job(spark, warehouse).collect()}
    # 16 July is the fifteenth day after the return, 17 July is too late.
    assert revenue == {(7, UPTOWN, 200, money(24)), (7, UPTOWN, 201, money("19.99"))}
    assert tuple(returns.repurchase_two_weeks_job(spark, warehouse).first()) == (2, 1, money("43.99"), money("22.00"), money(50))
