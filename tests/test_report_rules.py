"""Client and price-test rules on small hand-built rows.

Names, addresses and tags below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import d, money, table, ts
from retail_lens.config import ClientsConfig, PriceTestConfig, STYLIST_TAGS
from retail_lens.plans import clients, geo_holdout, price_test

CFG = ClientsConfig(as_of=dt.datetime(2025, 7, 30, 12))   # cut-off 2025-07-28


def test_spend_tier_bounds(spark):
    values = [None, "4999.99", "5000.00", "6999.99", "7000.00", "9999.99", "10000.00"]
    df = spark.createDataFrame([(money(v) if v else None,) for v in values], "net decimal(18,2)")
    got = [r[0] for r in df.select(clients.spend_tier("net", CFG.tier_bounds)).collect()]
    assert got == [None, None, "Tier 1", "Tier 1", "Tier 2", "Tier 2", "Tier 3"]


def test_top_product_ties_and_null_titles(spark):
    rows = [(1, None, 5), (1, "b", 5), (1, "a", 3), (1, "a", None),
            (2, None, 6), (2, "a", 5),
            (3, "b", 2), (3, "a", 1), (3, "a", 1),
            (None, "z", 100)]
    lines = spark.createDataFrame(rows, "customer_id long, product_title string, order_quantity long")
    got = {r.customer_id: (r.product_title, r.total_units) for r in clients.top_product_l12m(lines).collect()}
    # Ties go to the smaller title and a NULL title only wins outright; guests are left out.
    assert got == {1: ("b", 5), 2: (None, 6), 3: ("a", 2)}


def test_latest_billing_address_falls_back_field_by_field(spark):
    headers = table(spark, "order_headers", [
        {"order_id": 10, "customer_id": 1, "billing_city": None, "billing_country": "US", "billing_zip": "10001",
         "destination_city": "Austin", "destination_country": "us", "destination_zip": "73301"},
        {"order_id": 11, "customer_id": 1, "billing_city": "Reno", "billing_country": None,
         "destination_city": "Sparks", "destination_country": "United States", "destination_zip": "89501"},
        {"order_id": 12, "customer_id": 1, "billing_city": "Boise", "billing_country": "US",
         "cancelled_at": ts("2025-07-02T00:00:00")},
        {"order_id": 13, "customer_id": 1, "billing_city": "Tulsa", "billing_country": None,
         "destination_city": None, "destination_country": "US"},
        {"order_id": 20, "customer_id": 2, "billing_city": "Miami", "billing_country": "US"},
        {"order_id": 21, "customer_id": 2, "billing_city": "Tampa", "billing_country": "US"},
    ])
    eligible = {"gift_card": False, "is_item_gwp_adj": False, "is_lion_discount_applied": False}
    attrs = table(spark, "line_attrs", [
        {"order_id": 10, "line_items_id": 101, "order_date": d("2025-06-30"),
         "order_processed_date_pst": d("2025-07-01"), **eligible},
        {"order_id": 11, "line_items_id": 111, "order_date": d("2025-06-30"),
         "order_processed_date_pst": d("2025-07-01"), **eligible},
        {"order_id": 12, "line_items_id": 121, "order_date": d("2025-07-02"),
         "order_processed_date_pst": d("2025-07-02"), **eligible},
        {"order_id": 13, "line_items_id": 131, "order_date": d("2025-07-03"),
         "order_processed_date_pst": d("2025-07-03"), **eligible},
        # customer 2: the newer order's only line is a gift card, the older one is in the lookback
        {"order_id": 20, "line_items_id": 201, "order_date": d("2022-08-01"),
         "order_processed_date_pst": d("2022-08-01"), **eligible},
        {"order_id": 21, "line_items_id": 211, "order_date": d("2025-07-05"),
         "order_processed_date_pst": d("2025-07-05"), **{**eligible, "gift_card": None}},
        # processed late, but counted by the order's own date, which is before the lookback
        {"order_id": 21, "line_items_id": 212, "order_date": d("2022-07-28"),
         "order_processed_date_pst": d("2025-07-06"), **eligible},
    ])
    got = {r.customer_id: (r.order_id, r.billing_city, r.billing_country, r.billing_zip)
           for r in clients.latest_billing_address(headers, attrs, CFG).collect()}
    # Orders 10 and 11 tie on the day; the greater order wins and each field falls back alone.
    assert got == {1: (11, "Reno", "United States", "89501"), 2: (20, "Miami", "US", None)}


def test_stylist_assignment_order_and_local_date(spark):
    accounts = table(spark, "customer_accounts", [
        {"customer_id": 1, "tags": "#WestStyle, #northstyle", "updated_at": ts("2025-07-01T10:00:00")},
        {"customer_id": 2, "tags": "#formerstyle", "updated_at": ts("2025-07-02T03:00:00")},
        {"customer_id": 3, "tags": "vip", "updated_at": ts("2025-07-02T03:00:00")},
    ])
    history = table(spark, "customer_tag_history", [
        {"customer_id": 1, "tags": "#eaststyle", "updated_at": ts("2024-03-10T06:59:59")},
        {"customer_id": 1, "tags": "#northstyle", "updated_at": ts("2024-05-01T00:00:00")},
        {"customer_id": 2, "tags": "vip", "updated_at": ts("2023-01-01T00:00:00")},
    ])
    tagged = clients.tagged_customers(accounts, STYLIST_TAGS)
    first = clients.first_tagged_dates(history, STYLIST_TAGS)
    got = {r.customer_id: (r.stylist_tags, r.stylist_tagged_date)
           for r in clients.stylist_assignment(tagged, first, STYLIST_TAGS, CFG.local_tz).collect()}
    assert got == {
        # first listed tag wins; first date of any stylist tag, as a Los Angeles date
        1: ("#northstyle", dt.datetime(2024, 3, 9)),
        # no stylist tag in the history: the account's own time, unchanged
        2: ("#formerstyle", dt.datetime(2025, 7, 2, 3)),
    }


def test_price_test_periods_and_groups(spark):
    cfg = PriceTestConfig()
    days = ["2025-02-26", "2025-02-27", "2025-04-09", "2025-04-10", "2025-04-11", "2025-04-25", "2025-04-26"]
    df = spark.createDataFrame([(d(x), c) for x in days for c in ("France", "South Korea")],
                               "order_date date, country string")
    labelled = price_test.label_country_groups(
        price_test.label_test_periods(df, cfg.launch, cfg.end, cfg.pre_weeks), cfg.standalone, cfg.other_group)
    got = sorted((r.order_date.isoformat(), r.country, r.period, r.group) for r in labelled.collect())
    want = sorted(
        (x, c, p, "EU" if c == "France" else c)
        for x, p in [("2025-02-27", "pre-test"), ("2025-04-09", "pre-test"),
                     ("2025-04-11", "test"), ("2025-04-25", "test")]
        for c in ("France", "South Korea")
    )
    assert got == want


def test_country_codes_join_ignoring_case_but_group_as_stored(spark):
    sessions = table(spark, "web_sessions", [
        {"session_date": d("2025-04-11"), "country_code": "de", "country": "Germany", "sessions": 10},
        {"session_date": d("2025-04-11"), "country_code": "DE", "country": "Germany", "sessions": 5},
        {"session_date": d("2025-04-11"), "country_code": "ie", "country": "Ireland", "sessions": 7},
    ])
    orders = table(spark, "orders_daily", [
        {"attributed_country_code": "de", "source_name_adj": "web", "order_date": d("2025-04-11"),
         "orders": 2, "product_qty": 3, "revenue": money(20)},
        {"attributed_country_code": "de", "source_name_adj": "app", "order_date": d("2025-04-11"),
         "orders": 1, "product_qty": 1, "revenue": money(5)},
        {"attributed_country_code": "DE", "source_name_adj": "retail", "order_date": d("2025-04-11"),
         "orders": 9, "product_qty": 9, "revenue": money(90)},
        {"attributed_country_code": "IE", "source_name_adj": "web", "order_date": d("2025-04-11"),
         "orders": 4, "product_qty": 4, "revenue": money(40)},
        {"attributed_country_code": "DE", "source_name_adj": None, "order_date": d("2025-04-11"),
         "orders": 8, "product_qty": 8, "revenue": money(80)},
    ])
    cfg = PriceTestConfig()
    codes = price_test.country_code_map(sessions, cfg.countries)
    daily = price_test.country_daily_orders(orders, codes, cfg.as_of, cfg.excluded_sources)
    # 'de' and 'DE' both name Germany, so each order row meets two map rows.
    assert [(r.attributed_country_code, r.total_orders, r.total_revenue) for r in daily.collect()] == [
        ("de", 6, money(50))]
    joined = price_test.orders_with_traffic(daily, price_test.country_daily_traffic(sessions, cfg.as_of))
    got = sorted((r.traffic_country_code, r.total_sessions) for r in joined.collect())
    assert got == [("DE", 5), ("de", 10)]
    assert joined.agg(F.sum("total_orders")).first()[0] == 12


def test_price_test_lift_by_hand(spark):
    rows = [  # country, day, sessions, orders, revenue, period, group
        ("United States", "2025-03-01", 100, 10, "100.00", "pre-test", "United States"),
        ("United States", "2025-03-02", 100, 10, "100.00", "pre-test", "United States"),
        ("United States", "2025-04-12", 100, 12, "110.00", "test", "United States"),
        ("France", "2025-03-01", 50, 5, "40.00", "pre-test", "EU"),
        ("Germany", "2025-03-01", 50, 5, "60.00", "pre-test", "EU"),
        ("France", "2025-03-02", 50, 5, "40.00", "pre-test", "EU"),
        ("Germany", "2025-03-02", 50, 5, "60.00", "pre-test", "EU"),
        ("France", "2025-04-12", 60, 9, "66.00", "test", "EU"),
        ("Germany", "2025-04-12", 60, 9, "66.00", "test", "EU"),
        ("South Korea", "2025-03-01", None, 3, "30.00", "pre-test", "South Korea"),
    ]
    df = spark.createDataFrame(
        [(c, d(day), s, o, money(r), p, g) for c, day, s, o, r, p, g in rows],
        "country string, order_date date, total_sessions long, total_orders long, "
        "total_revenue decimal(18,2), period string, group string",
    )
    got = {r.test_group: r for r in price_test.price_test_lift(df, PriceTestConfig()).collect()}
    eu = got["EU"]
    assert (eu.pre_days, eu.test_days) == (2, 1)
    # Conversion 0.10 -> 0.15 against 0.10 -> 0.12; revenue per day 100 -> 132 against 100 -> 110.
    assert eu.orders_per_session_lift == pytest.approx(0.25)
    assert eu.revenue_per_day_lift == pytest.approx(0.20)
    kr = got["South Korea"]
    assert kr.test_orders_per_session is None and kr.orders_per_session_lift is None
    assert kr.revenue_per_day_lift is None and kr.control_group == "United States"


def test_tier_migration_by_hand(spark):
    lines = spark.createDataFrame(
        [(1, d("2023-08-15"), money(6000)), (1, d("2024-07-10"), money(2000)),
         (2, d("2024-01-05"), money(4000)), (2, d("2024-01-20"), None)],
        "customer_id long, order_processed_date_pst date, net_sales_usd decimal(18,2)")
    assignment = spark.createDataFrame([(1, "#northstyle"), (2, "#weststyle")],
                                       "customer_id long, stylist_tags string")
    got = [tuple(r) for r in clients.client_tier_migration(
        lines, assignment, CFG.migration_report_months, CFG.tier_bounds).orderBy("customer_id", "month_end").collect()]
    # July 2024: August 2023 to July 2024 holds 8000 (Tier 2), June's window only 6000 (Tier 1).
    # August 2024: the August 2023 spend has left the window.  Client 2 never reaches a tier.
    assert got == [
        (1, "#northstyle", d("2024-07-31"), money(8000), "Tier 2", "Tier 1", "up"),
        (1, "#northstyle", d("2024-08-31"), money(2000), None, "Tier 2", "down"),
    ]


def test_holdout_market_balance_by_hand(spark):
    panel = spark.createDataFrame(
        [("pre-test", 2025, "retail", "NEW YORK", 1, "300.00", 30, 900),
         ("pre-test", 2025, "retail", "NEW YORK", 1, "100.00", 10, 100),   # a second store region
         ("pre-test", 2025, "retail", "DETROIT", 1, "600.00", 60, 1000),
         ("pre-test", 2025, "retail", "LOS ANGELES", 0, "0.00", 0, 50),
         ("pre-test", 2025, "digital", "LOS ANGELES", 0, "0.00", 0, None),
         ("daily", 2025, "retail", "DETROIT", 1, "999.00", 99, 999)],
        "period string, fiscal_year int, channel string, dma_region string, holdout_signal int, "
        "total_revenue string, total_orders long, total_traffic long",
    ).withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,10)"))
    got = {(r.channel, r.dma_region): r for r in geo_holdout.holdout_market_balance(panel).collect()}
    ny, det = got[("retail", "NEW YORK")], got[("retail", "DETROIT")]
    assert (ny.pre_test_revenue, ny.pre_test_orders, ny.pre_test_traffic, ny.arm_markets) == (money(400), 40, 1000, 2)
    assert ny.revenue_share == pytest.approx(0.4) and det.orders_share == pytest.approx(0.6)
    # A control arm with no revenue has no shares; daily rows are not part of the baseline.
    assert got[("retail", "LOS ANGELES")].revenue_share is None
    assert got[("digital", "LOS ANGELES")].pre_test_traffic is None
    assert len(got) == 4


def test_new_and_returning_store_customers_by_hand(spark):
    day = dt.date(2025, 7, 2)
    lines = [(1, day, 10, "retail"), (1, day, 10, "retail"), (1, day, 11, "retail"), (1, day, 12, "digital"), (1, day, None, "retail"),
             (1, dt.date(2025, 6, 1), 11, "retail")]
    omni = spark.createDataFrame(lines, "location_id long, order_date date, customer_id long, digital_vs_retail string")
    first = spark.createDataFrame([(10, day), (11, dt.date(2025, 6, 1)), (12, day)], "customer_id long, min_purchase_date date")
    found = geo_holdout.store_new_vs_returning(omni, first, dt.date(2025, 6, 15)).collect()
    assert [tuple(r) for r in found] == [(1, day, 1, 1)]
