"""Hand-verified test cases for prices, file ingestion, panels, queries and job parameters."""

from datetime import date

import pytest

from tests.support import assert_matches_sql, rows
from tradeloom.cli import find_jobs
from tradeloom.errors import VerificationError
from tradeloom.jobs import landing, panels, panels_sql, questions, questions_sql
from tradeloom.jobs.dashboard import prepare_dashboard_reports
from tradeloom.jobs.dashboard_sql import VIZ_TOP_10_CUSTOMERS_BY_TRADE_AMOUNT
from tradeloom.plans import prices, reports
from tradeloom.plans.panels import summarize_sector_prices
from tradeloom.plans.questions import sector_volume_last_month

DAY_1, DAY_2, DAY_3 = (date(2026, 1, day) for day in (1, 2, 3))
PORTFOLIO_VALUE_SCHEMA = "trade_date date, stock_ticker string, cumulative_portfolio_value double, quantity bigint"


@pytest.mark.parametrize(
    ("trades", "estimate"),
    [
        ([(100, 2), (200, 4), (50, 0)], 50),
        ([(9, 0)], None),
        ([(9, 2), (9, -2)], None),
        ([(None, 2)], 0),
    ],
)
def test_estimated_price_is_portfolio_value_per_share(table, trades, estimate):
    estimates_df = prices.estimate_prices(
        table(PORTFOLIO_VALUE_SCHEMA, [(DAY_1, "A", *trade) for trade in trades])
    )
    assert rows(estimates_df) == [(DAY_1, "A", estimate)]


def test_estimate_imputes_only_missing_prices_and_is_forward_filled(table):
    wide_prices_df = table(
        "price_date date, a double", [(DAY_3, None), (DAY_1, 10), (DAY_2, None)]
    )
    trades_df = table(
        PORTFOLIO_VALUE_SCHEMA, [(DAY_1, "A", 7, 1), (DAY_2, "A", 100, 2)]
    )
    assert [row[2] for row in rows(prices.get_filled_prices(wide_prices_df))] == [
        10,
        10,
        10,
    ]
    imputed_rows = [
        row[2:] for row in rows(prices.impute_prices(wide_prices_df, trades_df))
    ]
    assert imputed_rows == [(10, "observed"), (50, "estimated"), (50, "carried")]


def test_price_table_without_ticker_columns_returns_no_rows(table):
    assert rows(prices.get_trade_prices(table("price_date date", [DAY_1]))) == []


@pytest.mark.parametrize(
    ("earlier", "volume"), [(date(2023, 12, 31), 5), (date(2023, 11, 30), None)]
)
def test_last_month_is_relative_to_latest_trade_with_non_null_sector(
    table, earlier, volume
):
    input_rows = [
        (earlier, "Tech", 5),
        (date(2024, 1, 15), "Food", 1),
        (date(2025, 1, 1), None, 1),
    ]
    fact_df = table("trade_date date, stock_sector string, quantity bigint", input_rows)
    assert rows(sector_volume_last_month(fact_df, "Tech")) == [
        (date(2023, 12, 1), volume)
    ]


def test_holiday_percentage_rounds_half_to_even(spark):
    fact_df = spark.range(800).selectExpr(
        "id = 0 AS is_holiday",
        "id AS quantity",
        "1D AS stock_price",
        "1D AS total_trade_amount",
    )
    assert [row[-1] for row in rows(reports.holiday_patterns(fact_df))] == [99.88, 0.12]


def test_sector_summary_filters_by_date_range_and_sector(table):
    input_rows = [(DAY_1, "A", 100), (DAY_2, "A", 1), (DAY_3, "A", 3), (DAY_2, "B", 7)]
    report_df = table(
        "trade_date date, sector string, avg_stock_price double", input_rows
    )
    assert rows(summarize_sector_prices(report_df, DAY_2, DAY_3, "A")) == [
        ("A", 2, 1, 3)
    ]


def test_panels_are_served_from_stored_reports_without_raw_inputs(
    spark, awkward, warehouse
):
    prepare_dashboard_reports(spark, awkward, warehouse.root)
    panel_jobs = {
        name: job
        for name, job in find_jobs().items()
        if job.__module__ == panels.__name__
    }
    assert len(panel_jobs) == 8
    for name, job in panel_jobs.items():
        panel_df = job(spark, "no such folder", warehouse=warehouse.root)
        assert_matches_sql(panel_df, getattr(panels_sql, name.upper()), awkward)


def test_ticker_filter_does_not_affect_overall_kpis(spark, awkward):
    all_rows = rows(panels.ticker_kpis(spark, awkward))
    filtered_rows = rows(panels.ticker_kpis(spark, awkward, ticker="CCC"))
    assert filtered_rows == [row for row in all_rows if row[0] == "CCC"] != []


@pytest.mark.parametrize(
    ("job", "argument", "statement"),
    [
        (panels.top_customers_by_type, "All", VIZ_TOP_10_CUSTOMERS_BY_TRADE_AMOUNT),
        (
            panels.most_active_customers,
            3,
            panels_sql.MOST_ACTIVE_CUSTOMERS.replace(" 20", " 3"),
        ),
        (
            questions.customer_trades,
            0,
            questions_sql.CUSTOMER_TRADES.replace("4747", "0"),
        ),
        (
            questions.customer_trades,
            99,
            questions_sql.CUSTOMER_TRADES.replace("4747", "99"),
        ),
        (
            questions.tickers_in_tier,
            "Mid",
            questions_sql.TICKERS_IN_TIER.replace("High", "Mid"),
        ),
        (
            questions.retail_avg_trade_size,
            "Institutional",
            questions_sql.RETAIL_AVG_TRADE_SIZE.replace("Retail", "Institutional"),
        ),
        (
            questions.sector_volume_last_month,
            "Énergie",
            questions_sql.SECTOR_VOLUME_LAST_MONTH.replace("Technology", "Énergie"),
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parameterized_jobs_match_reference_sql(
    spark, awkward, job, argument, statement
):
    assert_matches_sql(job(spark, awkward, argument), statement, awkward)


def test_rejected_lines_are_quarantined_once_with_reason(spark, awkward, warehouse):
    first_run_rows = rows(landing.ingest_trade_files(spark, awkward, warehouse.root))
    assert (
        rows(landing.ingest_trade_files(spark, awkward, warehouse.root))
        == first_run_rows
    )
    assert [row[2] for row in first_run_rows] == [2, 1, 2, 5, 11, 14]
    assert first_run_rows[2][3:] == (
        date(2026, 1, 2),
        None,
        'A,"A"',
        " buy ",
        5,
        0.5,
        5.0,
    )

    quarantined_rows = rows(warehouse.read("quarantined_lines"))
    assert all(line_text for _, _, line_text, _ in quarantined_rows)
    assert [(file_name, reason) for file_name, _, _, reason in quarantined_rows] == [
        ("blank_header.csv", "file has no header"),
        ("no_header.csv", "file has no header"),
        ("plain.csv", "transaction_id is no bigint"),
        *[("plain.csv", "quote stays open")] * 2,
        *[("plain.csv", "trade_date is no date")] * 2,
        ("plain.csv", "customer_id is no bigint"),
        ("plain.csv", "quantity is no bigint"),
        ("plain.csv", "average_trade_size is no double"),
        ("plain.csv", "transaction_id is no bigint"),
        ("plain.csv", "transaction_id is missing"),
        *[("plain.csv", "field count differs from the header's")] * 3,
        ("renamed.csv", "transaction_id is missing"),
    ]


def test_new_files_are_ingested_incrementally(spark, awkward, sample, warehouse):
    row_counts = [
        landing.ingest_trade_files(spark, input_dir).count()
        for input_dir in (awkward, sample)
    ]
    landing.ingest_trade_files(spark, awkward, warehouse.root)
    assert landing.ingest_trade_files(spark, sample, warehouse.root).count() == sum(
        row_counts
    )


def test_duplicate_ingested_lines_fail_reconciliation_on_next_load(
    spark, awkward, warehouse
):
    ingested_df = landing.ingest_trade_files(spark, awkward, warehouse.root)
    warehouse.append("ingested_trades", ingested_df.limit(1))
    with pytest.raises(VerificationError, match="do not add up"):
        landing.ingest_trade_files(spark, awkward, warehouse.root)
