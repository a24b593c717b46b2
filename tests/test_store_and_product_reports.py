"""Store, product and cohort reports on a few rows worked out by hand. All rows are made up for the test."""

from decimal import Decimal

import pytest

from builders import d, money, table
from retail_lens.plans.clients import customer_cohort_retention, eligible_lines
from retail_lens.plans.returns import product_return_rates, refund_amount_usd
from retail_lens.plans.stores import comparable_store_sales, store_sales_reconciliation

SOLD = {"gift_card": False, "is_item_gwp_adj": False, "is_lion_discount_applied": False}


def store_day(store, day, net, orders=1):
    date = d(day)
    return {"location_id": store, "day": date, "net_sales": money(net), "total_orders": orders,
            "fiscal_year": date.year, "fiscal_week": (date.timetuple().tm_yday - 1) // 7 + 1}


def test_a_young_store_counts_only_among_all_sales(spark):
    days = [store_day(1, "2024-03-05", 100), store_day(1, "2025-03-04", 150), store_day(1, "2025-03-04", 150)]
    places = [{"location_id": 1, "name": n, "city": "Miami", "region": "Florida"} for n in ("Old name", "New name")]
    places += [{"location_id": 2, "name": "Young", "city": "Miami", "region": "Florida"}]
    young = [store_day(2, "2024-03-06", 7), store_day(2, "2025-03-04", 20)]  # a day short of the year

    def report(rows):
        found = comparable_store_sales(table(spark, "store_daily", rows), table(spark, "locations", places))
        return {(r.fiscal_year, r.store_region): tuple(r)[3:] for r in found.collect()}

    assert report(days)[2025, "Miami"] == (money(150), 1, 1, money(150), money(100), 0.5)
    assert report(days + young)[2025, "Miami"] == (money(170), 1, 1, money(150), money(100), 0.5)
    assert report(days + young)[2024, "Miami"] == (money(107), 0, 0, money(0), money(0), None)


def test_store_days_that_agree_differ_or_lack_a_report(spark):
    def line(store, day, order, item, gross, channel="retail", duty=0):
        return {"location_id": store, "order_date": d(day), "order_id": order, "line_items_id": item, "digital_vs_retail": channel,
                "gross_sales_usd": money(gross), "total_discounts_usd": money(1), "line_item_duties_usd": None if duty is None else money(duty)}

    lines = [line(1, "2025-01-01", 1, 1, 11), line(1, "2025-01-01", 1, 2, 21, " Retail ", None), line(1, "2025-01-01", 2, 3, 5, "digital")]
    lines += [line(2, "2025-01-02", 3, 4, 8)]
    days = [store_day(1, "2025-01-01", 30), store_day(1, "2025-01-01", 30), store_day(1, "2025-01-02", 0, 0), store_day(1, "2025-01-03", 0, None)]
    found = store_sales_reconciliation(table(spark, "store_daily", days), table(spark, "omni_lines", lines + lines[:1]))
    assert {(r[0], str(r[1])): tuple(r)[2:] for r in found.collect()} == {
        (1, "2025-01-01"): (1, 1, money(30), money(30), "match"),
        (1, "2025-01-02"): (0, 0, money(0), money(0), "match"),
        (1, "2025-01-03"): (None, 0, money(0), money(0), "differs"),
        (2, "2025-01-02"): (None, 1, None, money(7), "no report"),
    }


@pytest.mark.parametrize("repeats", [1, 3])
def test_repeated_refunds_change_no_return_rate(spark, repeats):
    attrs = [SOLD | {"order_id": 1, "line_items_id": i, "product_title": title, "digital_vs_retail": channel} for i, title, channel in [
        (1, "Coat", "digital"), (2, " COAT ", "digital"), (3, "coat", "digital"), (4, "Coat", "retail"), (5, None, "digital")]]
    facts = [{"order_id": 1, "line_items_id": i, "subtotal_refunded_usd": money(10 * i), "rate": Decimal(1)} for i in range(1, 6)]
    refunds = [(1, 7, 5), (1, 1, 5), (2, 1, 5), (3, 7, 0), (4, 7, 5)]  # line, location, amount
    refunds = [{"order_id": 1, "refund_line_item_id": i, "location_id": place, "agg_subtotal": money(x), "latest_refund_line_item_id": 1}
               for i, place, x in refunds] * repeats
    places = [{"location_id": 1, "name": "Distribution Center"}, {"location_id": 7, "name": "Uptown"}]
    sold = eligible_lines(table(spark, "line_attrs", attrs), table(spark, "order_headers", [{"order_id": 1}]))
    facts = table(spark, "line_facts", facts)
    found = product_return_rates(sold, refund_amount_usd(table(spark, "refund_lines", refunds), facts), facts, table(spark, "locations", places))
    assert {tuple(r) for r in found.collect()} == {("coat", 3, 2, 1, money(30), 2 / 3), (None, 1, 0, 0, money(0), 0.0)}


def test_cohorts_start_complete(spark):
    bought = [(1, 7, "2024-01-31"), (2, 7, "2024-02-01"), (2, 7, "2024-02-03"), (3, 8, "2024-01-05"), (4, None, "2024-01-05"), (5, 9, "2024-02-09")]
    attrs = [SOLD | {"order_id": o, "line_items_id": i, "order_processed_date_pst": d(day)} for i, (o, _, day) in enumerate(bought)]
    facts = [{"order_id": o, "line_items_id": i, "net_sales_usd": money(10)} for i, (o, _, _) in enumerate(bought) if o != 5]
    headers = [{"order_id": o, "customer_id": c} for o, c in {(o, c) for o, c, _ in bought}]
    found = customer_cohort_retention(table(spark, "line_attrs", attrs), table(spark, "line_facts", facts), table(spark, "order_headers", headers))
    assert {(str(r[0]), *r[1:]) for r in found.collect()} == {
        ("2024-01-01", 0, 2, 2, 2, money(20), 1.0), ("2024-01-01", 1, 2, 1, 1, money(20), 0.5), ("2024-02-01", 0, 1, 1, 1, money(0), 1.0),
    }
