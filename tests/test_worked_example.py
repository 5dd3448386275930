"""Check job output against hand-computed results for seven synthetic trades.

id  day       customer  stock  side  shares  price  amount
1   Friday    1         AAA    BUY   10      10     100
2   Saturday  1         AAA    SELL  4       10     40      forward-filled price
3   Sunday    4747      AAA    BUY   5       -      -       no price row on Sundays
4   Monday    4747      BBB    BUY   2       100    200     holiday; duplicated row
5   Monday    3         AAA    SELL  -1      20     -20     unknown customer
6   -         1         ZZZ    -     7       -      -       unknown stock
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from math import log

import pytest

from tests.support import rows, write_inputs
from tradeloom.cli import find_jobs
from tradeloom.schemas import DIM_CUSTOMER, DIM_STOCK, TRADES

FRIDAY = date(2026, 1, 30)
SATURDAY = date(2026, 1, 31)
SUNDAY = date(2026, 2, 1)
MONDAY = date(2026, 2, 2)
EARLY, LATE = (datetime(2026, 2, 3, hour, tzinfo=UTC) for hour in (8, 9))
LN_10, LN_20, LN_100 = log(10), log(20), log(100)
TECH_PRICE = (2 * LN_10 + LN_20) / 3
MONDAY_PRICE = (2 * LN_100 + LN_20) / 3

TRADE_ROWS = [
    (1, FRIDAY, 1, "AAA", "BUY", 10, 1.0, 50.0),
    (2, SATURDAY, 1, "AAA", "SELL", 4, 2.0, 48.0),
    (3, SUNDAY, 4747, "AAA", "BUY", 5, 3.0, 5.0),
    *[(4, MONDAY, 4747, "BBB", "BUY", 2, 4.0, 6.0)] * 2,
    (5, MONDAY, 3, "AAA", "SELL", -1, 5.0, -8.0),
    (6, None, 1, "ZZZ", None, 7, 90.0, None),
]

EXPECTED = {
    "clean_missing_prices": [
        (FRIDAY, "AAA", 10),
        (FRIDAY, "BBB", None),
        (SATURDAY, "AAA", 10),
        (SATURDAY, "BBB", None),
        (MONDAY, "AAA", 20),
        (MONDAY, "BBB", 100),
    ],
    "impute_prices_from_trades": [
        (FRIDAY, "AAA", 10, "observed"),
        (SATURDAY, "AAA", 12, "estimated"),
        (MONDAY, "AAA", 20, "observed"),
        (MONDAY, "BBB", 100, "observed"),
    ],
    "volume_by_ticker": [("AAA", 18), ("BBB", 4), ("ZZZ", 7)],
    "avg_price_by_sector": [
        ("Food", LN_100, 100),
        ("Technology", TECH_PRICE, 40 / 3),
        (None,) * 3,
    ],
    "weekend_trades_by_side": [("BUY", 1), ("SELL", 1)],
    "weekend_volume_by_sector": [("Technology", 9)],
    "amount_by_weekday": [("Friday", 100), ("Monday", 380), (None, 40)],
    "amount_by_weekday_dense": [
        ("Friday", 100),
        ("Monday", 380),
        ("Thursday", 0),
        ("Tuesday", 0),
        ("Wednesday", 0),
    ],
    "avg_amount_by_account_type": [("Institutional", 200), ("Retail", 70), (None, -20)],
    "holiday_trade_counts": [("Holiday", 3), ("Non-Holiday", 4)],
    "amount_by_tier_and_side": [
        ("High", "BUY", 100),
        ("High", "SELL", 20),
        ("Low", "BUY", 400),
        (None, None, None),
    ],
    "viz_stock_price_trends_by_sector": [
        (FRIDAY, "Technology", LN_10, 10),
        (SATURDAY, "Technology", LN_10, 4),
        (SUNDAY, "Technology", None, 5),
        (MONDAY, "Food", LN_100, 4),
        (MONDAY, "Technology", LN_20, -1),
    ],
    "viz_buy_vs_sell_transactions": [
        ("BUY", 4, 19, (LN_10 + 2 * LN_100) / 3),
        ("SELL", 2, 3, (LN_10 + LN_20) / 2),
    ],
    "viz_trading_activity_by_day": [
        ("Friday", 100, 1, 10, LN_10),
        ("Monday", 380, 3, 3, MONDAY_PRICE),
        ("Saturday", 40, 1, 4, LN_10),
        ("Sunday", 0, 1, 5, None),
    ],
    "viz_customer_transaction_distribution": [
        (1, 3, 21, 140),
        (3, 1, -1, -20),
        (4747, 3, 9, 400),
    ],
    "viz_top_10_customers_by_trade_amount": [
        (1, "Retail", 140, 3, 21),
        (4747, "Institutional", 400, 3, 9),
    ],
    "viz_sector_comparison_dashboard": [
        ("Food", 2, 4, LN_100, 400),
        ("Technology", 4, 18, TECH_PRICE, 120),
    ],
    "viz_holiday_vs_nonholiday_patterns": [
        (False, 4, 26, LN_10, 140, 57.14),
        (True, 3, 3, MONDAY_PRICE, 380, 42.86),
    ],
    "viz_sector_comparison": [("Food", 2, 4, 100, 12), ("Technology", 4, 18, 14, 95)],
    "viz_top_customers": [(1, "Retail", 3, 50), (4747, "Institutional", 3, 6)],
    "holiday_trade_shares": [(False, 4, 57.1), (True, 3, 42.9)],
    "dashboard_kpis": [(3, 7 / 3, 3, 520, 2, 7, 29, (LN_10 + MONDAY_PRICE) / 2)],
    "sector_volume_last_month": [(date(2026, 1, 1), 14)],
    "top_customers": [(1, 140), (3, -20), (4747, 400)],
    "retail_avg_trade_size": [((2 + 2 + 5) / 3,)],
    "most_liquid_sector": [("Technology", 120)],
    "amount_by_side": [
        ("BUY", 500, 4, 400 / 6),
        ("SELL", 20, 2, 200 / 6),
        (None, None, 1, None),
    ],
    "trades_by_account_type": [("Institutional", 3), ("Retail", 3), (None, 1)],
    "headline_answers": [(3, 2, 42.86, "AAA", "Monday")],
    "customer_positions": [
        (1, "AAA", 6, 20, 120),
        (3, "AAA", 1, 20, 20),
        (4747, "AAA", 5, 20, 100),
        (4747, "BBB", 4, 100, 400),
    ],
    "ticker_price_stats": [
        ("AAA", TECH_PRICE, LN_10, log(2) / 3**0.5),
        ("BBB", LN_100, LN_100, 0),
        ("ZZZ", None, None, None),
    ],
    "quality_report": [
        ("duplicate_calendar_date", 0),
        ("duplicate_customer_id", 1),
        ("duplicate_stock_ticker", 0),
        ("duplicate_transaction_id", 1),
        ("missing_customer_id", 1),
        ("missing_stock_ticker", 1),
        ("missing_trade_date", 1),
        ("negative_average_trade_size", 0),
        ("negative_cumulative_portfolio_value", 1),
        ("negative_quantity", 1),
        ("total", 7),
    ],
    "latest_query_log_entries": [
        ("run", 1, None, None, None, "failed", EARLY),
        ("run", 1, None, None, None, "success", LATE),
    ],
    "query_run_health": [("run", EARLY, 2, 1, 50, False)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all jobs concurrently to make full use of the available cores."""
    stocks = [
        (1, "AAA", "", "High", "Technology", "Chips"),
        (2, "BBB", "", "Low", "Food", "Jam"),
    ]
    customers = [(1, 1, "Institutional"), (2, 4747, "Institutional"), (3, 1, "Retail")]
    log_entries = [
        {"query_number": 1, "status": "failed", "logged_at": EARLY},
        {"query_number": 1, "status": "success", "logged_at": LATE},
        {"query_number": 2, "status": "failed"},
    ]
    input_dir = write_inputs(
        tmp_path_factory.mktemp("example"),
        tickers=("aaa", "bbb"),
        trades=[dict(zip(TRADES.names, row)) for row in TRADE_ROWS],
        daily_trade_prices=[
            {"price_date": FRIDAY, "aaa": 10.0},
            {"price_date": SATURDAY},
            {"price_date": MONDAY, "aaa": 20.0, "bbb": 100.0},
        ],
        dim_customer=[dict(zip(DIM_CUSTOMER.names, row)) for row in customers],
        dim_stock=[dict(zip(DIM_STOCK.names, row)) for row in stocks],
        dim_date=[
            {
                "calendar_date": day,
                "day_name": f"{day:%A}",
                "is_weekend": day in (SATURDAY, SUNDAY),
                "is_holiday": day == MONDAY,
            }
            for day in (FRIDAY, SATURDAY, SUNDAY, MONDAY)
        ],
        query_run_logs=[
            {"dag_run_id": "run", "execution_date": EARLY, "queries": log_entries}
        ]
        * 2,
    )
    jobs = find_jobs()
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(jobs[name], spark, input_dir) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    def approx_if_numeric(value):
        return pytest.approx(value) if isinstance(value, int | float) else value

    assert rows(results[name].result()) == [
        tuple(map(approx_if_numeric, row)) for row in EXPECTED[name]
    ]
