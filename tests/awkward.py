"""Synthetic test inputs covering data quality issues that are absent from the sample tables.

Includes zero and negative prices, a ticker containing a dot, labels that differ only in case or
need quoting, skew from one trade duplicated across a third of the rows, and deliberately malformed
messages and CSV lines.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from math import nan
from pathlib import Path

from tests.support import write_inputs
from tradeloom.schemas import DIM_STOCK, TRADES

DAYS = [date(2025, 12, 20) + timedelta(offset) for offset in range(45)]
NOON = datetime(2026, 1, 1, 12, tzinfo=UTC)
HEADER = ",".join(TRADES.names)

STOCKS = [
    ("AAA", 'Acme, "the" first', "High", "Technology", "Retail"),
    ("B.X", "Two\nlines", "High", "Technology", "retail"),
    ("CCC", " padded ", "Mid", "Énergie", "Oil & Gas (`off`.shore)"),
    ("DDD", "", "High", None, None),
    ("EEE", None, None, "😀", ""),
    ("FFF", "\\", "Low", "ｚ", "a,b"),
    ("ZZZ", "Never traded", "High", "Unused", "Unused"),
]

MALFORMED_PAYLOADS = [
    None,
    "",
    '"EOS"',
    '{"EOS": true}',
    '{"EOS": true, "transaction_id": 5}',
    '{"EOS": false, "transaction_id": 6}',
    '[{"transaction_id": 7}]',
    '{"transaction_id": "8"}',
    '{"transaction_id": 9.5}',
    '{"transaction_id": 10, "quantity": 3',
    '{"transaction_id": 11} trailing',
    '{"transaction_id": 12}{"transaction_id": 13}',
    "{'transaction_id': 14}",
    ' {"transaction_id": 15, "note": {"text": "a } and \\"EOS\\""}}\n',
    '{"transaction_id": 16, "quantity": "n/a", "trade_date": "2026-02-30", "is_weekend": "yes"}',
    '{"quantity": 1.5, "trade_date": "2026-1-2", "stock_price": "NaN", "transaction_id": 17}',
    '{"transaction_id": 18, "quantity": 99999999999999999999, "stock_ticker": ""}',
    '{"transaction_id": 19, "stock_price": NaN}',
    '{"transaction_id": 20, "stock_price": Infinity, "quantity": 1}',
    '{"transaction_id": 21, "note": -Infinity}',
    '{"transaction_id": 22, "stock_sector": {"a": 1}, "day_name": [], "stock_price": "Infinity"}',
    '{"transaction_id": 23, "stock_ticker": "{\\"a\\":1}"}',
]

CSV_FILES = {
    "plain.csv": [
        HEADER,
        "1,2026-01-02,7,AAA,BUY,5,1.5,-2e3",
        '"2","2026-01-02","","A,""A""", buy ,+5,.5,5.',
        "",
        None,
        HEADER,
        '3,2026-01-02,7,"AAA,BUY,5,1.5,2',
        '4,2026-01-02,7,"AA"A,BUY,5,1.5,2',
        '5,2026-01-02,7,5" disk,BUY,5,1.5,2',
        "6,2026-02-30,7,AAA,BUY,5,1.5,2",
        "7,2026-1-2,7,AAA,BUY,5,1.5,2",
        "8,2026-01-02, 7,AAA,BUY,5,1.5,2",
        "9,2026-01-02,7,AAA,BUY,5.0,1.5,2",
        "10,2026-01-02,7,AAA,BUY,5,NaN,2",
        "99999999999999999999,2026-01-02,7,AAA,BUY,5,1.5,2",
        ",2026-01-02,7,AAA,BUY,5,1.5,2",
        "11,,,,,,,",
        "12,,,,,,",
        "13,,,,,,,,",
        " ",
        '14,,,"' + 'long, ""quoted"" ' * 20_000 + '",,,,',
    ],
    "odd_header.csv": [
        'quantity,"note, long",transaction_id,quantity,x,x, customer_id',
        "1,n,2,3,,,4",
    ],
    "renamed.csv": ["txn,quantity", "1,2"],
    "blank_header.csv": ["", "1,2"],
    "header_only.csv": [HEADER],
}


def write_edge_case_inputs(output_dir: Path) -> str:
    """Write the edge-case input tables, using a fixed seed so the data is deterministic."""
    rng = random.Random(7)
    trades = _generate_trades(rng)
    stocks = [
        dict(zip(DIM_STOCK.names, (key, *stock))) for key, stock in enumerate(STOCKS)
    ]
    return write_inputs(
        output_dir,
        tickers=("aaa", "b.x", "ccc", "ddd", "eee"),
        trades=trades,
        daily_trade_prices=_generate_prices(rng),
        dim_customer=_generate_customers(rng),
        dim_stock=stocks + stocks[:2],
        dim_date=_generate_calendar(rng),
        trade_messages=_generate_messages(rng, trades),
        wide_trade_messages=_generate_messages(rng, trades),
        trade_file_lines=_generate_lines(),
        analyst_queries=[
            {
                "query_number": 1,
                "user_query": "All trades?",
                "sql_text": "SELECT * FROM trades;",
            },
            {
                "query_number": 2**40,
                "user_query": "Tidy up.",
                "sql_text": "DROP VIEW trades",
            },
        ],
        query_run_logs=_generate_logs(rng),
    )


def _generate_trades(rng: random.Random) -> list[dict]:
    def sample_long_tail() -> float:
        return rng.choice(
            [rng.uniform(5, 9)] * 8 + [rng.uniform(500, 9000)] * 2 + [-3, 0]
        )

    trades = [
        {
            "transaction_id": index * 3 - 30,
            "trade_date": rng.choice([*DAYS, None]),
            "customer_id": rng.choice([*range(24), 4747, 4747, None, None]),
            "stock_ticker": rng.choice(
                [*(stock[0] for stock in STOCKS[:-1]), "aaa", "", None]
            ),
            "transaction_type": rng.choice(
                ["BUY", "BUY", "SELL", "SELL", "buy ", None]
            ),
            "quantity": rng.choice([int(sample_long_tail())] * 12 + [None, -1]),
            "average_trade_size": rng.choice([sample_long_tail()] * 12 + [None, nan]),
            "cumulative_portfolio_value": rng.choice(
                [sample_long_tail()] * 12 + [None, nan, -0.5]
            ),
        }
        for index in range(400)
    ]
    duplicate_trade = dict(
        zip(TRADES.names, (10**15, DAYS[16], 4747, "AAA", "BUY", 7, 7.0, 7.0))
    )
    trades += [duplicate_trade] * 200 + trades[:9]
    rng.shuffle(trades)
    return trades


def _generate_prices(rng: random.Random) -> list[dict]:
    prices = [
        {
            "price_date": day,
            "aaa": rng.choice([rng.uniform(9, 11)] * 5 + [900.0, None, nan]),
            "b.x": rng.uniform(40, 60) if index > 12 else None,
            "ccc": rng.choice([rng.uniform(1, 2), 0.0, -0.5, -4.0, None]),
            "ddd": 0.1,
        }
        for index, day in enumerate(DAYS)
        if day.weekday() != 6
    ]
    rng.shuffle(prices)
    return prices


def _generate_customers(rng: random.Random) -> list[dict]:
    return [
        {
            "customer_key": 1000 - index,
            "customer_id": customer_id,
            "account_type": rng.choice(
                ["Retail", "Retail", "Institutional", "Retail ", None]
            ),
            "avg_trade_size_baseline": rng.choice(
                [rng.uniform(1, 9)] * 9 + [1e5, None, nan]
            ),
        }
        for index, customer_id in enumerate([*range(20), 4747, 99, *range(8)])
    ]


def _generate_calendar(rng: random.Random) -> list[dict]:
    date_rows = [
        {
            "date_key": int(f"{day:%Y%m%d}"),
            "calendar_date": day,
            "month_name": f"{day:%B}",
            "day_name": rng.choice([f"{day:%A}"] * 10 + ["monday", "Funday", None]),
            "is_weekend": rng.choice([day.weekday() > 4] * 10 + [True, None]),
            "is_holiday": rng.choice([False] * 6 + [True, None]),
        }
        for day in DAYS[2:]
    ]
    return date_rows + date_rows[:15]


def _generate_messages(rng: random.Random, trades: list[dict]) -> list[dict]:
    records = [
        trade
        | {
            "transaction_id": trade["transaction_id"] + rng.choice([0, 1]),
            "stock_price": rng.choice([rng.uniform(0, 30), None]),
            "customer_account_type": rng.choice(["Retail", "Broker", None]),
            "account_type": rng.choice(["Retail", "0"]),
            "day_name": rng.choice(["Monday", "Sunday", "monday", None]),
            "is_weekend": rng.choice([True, False, None]),
            "stock_sector": rng.choice(["Technology", "Unused", "😀", None]),
        }
        for trade in trades[:90]
    ]
    payloads = [json.dumps(record, default=str) for record in records + records[:10]]
    return [
        {
            "message_id": index,
            "sent_at": NOON + timedelta(rng.randrange(3)),
            "payload": payload,
        }
        for index, payload in enumerate(
            payloads[:50] + MALFORMED_PAYLOADS + payloads[50:]
        )
    ]


def _generate_lines() -> list[dict]:
    lines = [
        (name, *line)
        for name, texts in CSV_FILES.items()
        for line in enumerate(texts, start=1)
    ]
    lines.append(("no_header.csv", 2, "1,2026-01-02,7,AAA,BUY,5,1.5,2"))
    columns = ("line_id", "file_name", "line_number", "line_text")
    return [dict(zip(columns, (line_id, *line))) for line_id, line in enumerate(lines)]


def _generate_logs(rng: random.Random) -> list[dict]:
    def generate_entry() -> dict:
        return {
            "query_number": rng.choice([1, 2, 3, 4, 5, None]),
            "user_query": rng.choice(["a", "B", "é", None]),
            "agent_response": rng.choice(["one answer", "another"]),
            "status": rng.choice(["success", "success", "failed", "Success", None]),
            "logged_at": rng.choice([NOON, NOON + timedelta(1), None]),
        }

    logs = [
        {
            "dag_run_id": f"run {index % 5}",
            "execution_date": NOON - timedelta(index),
            "queries": [generate_entry() for _ in range(8)] + [None, {}],
        }
        for index in range(8)
    ]
    empty_runs = [
        {"dag_run_id": "hollow", "execution_date": NOON, "queries": q}
        for q in (None, [])
    ]
    return logs + logs[:2] + empty_runs
