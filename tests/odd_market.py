"""Generate a small synthetic market dataset in which every supported edge case occurs frequently.

Values are sampled from short lists so that ties, rounding midpoints and threshold values are common.
The malformed strings are invented for these tests.
"""

import random
from datetime import date, datetime, time, timedelta

from tests.support import INF, NAN, weekdays

SECTORS = [
    "Fuels",
    "FUELS",
    "month",
    "a.b `c`, d=(e)",
    "Énergie 𝔔",
    "Unknown",
    "Unused",
]
TICKERS = [f"T{i}" for i in range(34)] + ["t1", "T1 ", "𝔔𝔔𝔔𝔔𝔔𝔔𝔔𝔔𝔔𝔔", "Ａ", 'a"b,c', ""]
NEW_SYMBOLS = ["NEW1", "NEW2", "NEW3", " NEW1", "ELEVENCHARS"]
DAYS = weekdays("2023-12-01", 401)

_FIRST_ID = 2**40
_TIERS = ["large", "mid", "Large", None]
_PRICE_LEVELS = [
    8,
    10,
    16,
    20,
    20.001,
    32,
    40,
    80,
    80.01,
    3.3,
    1.1,
    0.0001,
    0,
    -5,
    None,
]
_QUOTES = [
    33.080002,
    33.08,
    20.0,
    20.02,
    20.0201,
    1.00005,
    -1.00005,
    0.00004,
    0.00005,
    0.0,
    99999999.9999,
    NAN,
    None,
]
_EPS = [1, 1, 2, 0.95, 1.05, 0.2, 0.0016, 0.8, 1.0001, -0.4, -0.5, 0, None]
_EPS_TEXTS = [
    "1",
    "1.05",
    " 0.95 ",
    "+2.",
    ".5",
    "1.23455",
    "-1.23455",
    "12e-1",
    "0",
    "-0.4",
    "1E-9",
]
_MISSING_VALUE_TEXTS = ["NaN", " nan ", None]
_MALFORMED_TEXTS = [
    "",
    " ",
    "n/a",
    "1,23",
    "$1.23",
    "1.2\n",
    "\t1",
    "Infinity",
    "1d",
    "0x10",
    "-NaN",
]
_STATEMENT_ITEMS = {
    "income": [
        "Total Revenue",
        "Net Income",
        "Basic EPS",
        "net income",
        "Total Assets",
    ],
    "balance": [
        "Total Assets",
        "Stockholders Equity",
        "Ordinary Shares Number",
        "Net Income",
        None,
    ],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    security_ids = [_FIRST_ID + 3 * i for i in range(len(TICKERS) + 1)]
    symbols = [*TICKERS[:14], *TICKERS[-6:], *NEW_SYMBOLS, "STRANGER", None]
    return {
        "sectors": [
            (_FIRST_ID + i, name, rng.choice([None, "Trade"]))
            for i, name in enumerate(SECTORS)
        ],
        # Orphaned foreign keys: the last security id and one sector id have no dimension row.
        "securities": [
            (
                security_ids[i],
                ticker,
                f'The "{ticker}" 𝔔 Co ',
                _choose_sector_id(rng, i),
                rng.choice(_TIERS),
            )
            for i, ticker in enumerate(TICKERS)
        ],
        "daily_prices": _generate_prices(rng, security_ids),
        "fundamentals": [
            (
                security_id,
                quarter,
                *rng.choices(
                    [0, 1000.5, 2500, -300, 9e15, None], [1, 6, 6, 2, 1, 1], k=4
                ),
            )
            + (
                rng.choice([0, 100, 300, 5000, 10**12, None]),
                rng.choice(_EPS),
                rng.choice(_EPS),
            )
            for security_id in security_ids
            for quarter in _generate_quarters(rng)
        ],
        "analyst_estimates": [
            (security_id, quarter, *rng.choices(_EPS, k=2))
            for security_id in security_ids
            for quarter in _generate_quarters(rng)
        ],
        "universe": [
            (symbol,)
            for symbol in [*TICKERS[1:], *TICKERS[1:4], *NEW_SYMBOLS, "LONG_AND_SILENT"]
        ],
        "watchlist": [
            (symbol,) for symbol in [*TICKERS[:5], "T2", "T30", "t1", "NOWHERE"]
        ],
        "feed_profiles": _simulate_feed(rng, _generate_profiles(rng, symbols)),
        "feed_bars": _simulate_feed(rng, _generate_bars(rng, symbols)),
        "feed_statements": _simulate_feed(rng, _generate_statements(rng, symbols)),
        "feed_earnings": _simulate_feed(rng, _generate_earnings(rng, symbols)),
    }


def _choose_sector_id(rng: random.Random, security_index: int) -> int | None:
    """Choose a sector id. Every third security, including one whole correlated group, gets the first sector."""
    sector_index = (
        0 if security_index % 3 == 0 else rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 99, None])
    )
    return None if sector_index is None else _FIRST_ID + sector_index


def _generate_prices(rng: random.Random, security_ids: list[int]) -> list[tuple]:
    """Generate prices: half are random walks in three correlated groups, the rest erratic with gaps and nulls."""
    group_returns = [[rng.gauss(0, 0.02) for _ in DAYS] for _ in range(3)]
    price_rows = []
    for i, security_id in enumerate(security_ids):
        if i < len(security_ids) // 2:
            price = 50.0
            noise_std = rng.choice([0, 0.004, 0.008, 0.012])
            history = {}
            for trade_date, group_return in zip(DAYS, group_returns[i % 3]):
                history[trade_date] = price = round(
                    price * (1 + group_return + rng.gauss(0, noise_std)), 4
                )
        else:
            active_dates = DAYS[
                rng.choice([0, 0, 0, 0, 150, 400]) : rng.choice(
                    [None, None, None, None, 300]
                )
            ]
            coverage = rng.choice([0.1, 0.9, 1])
            history = {
                trade_date: rng.choice(_PRICE_LEVELS)
                for trade_date in active_dates
                if rng.random() < coverage
            }
        if i == 7:
            history = dict.fromkeys(DAYS, 25)
        for trade_date, price in history.items():
            high = rng.choice([price, price, 9])
            volume = rng.choice([0, 7, 900, None])
            price_rows.append(
                (security_id, trade_date, price, high, price, price, volume, price)
            )
    rng.shuffle(price_rows)
    return price_rows


def _generate_quarters(rng: random.Random) -> list[date]:
    """Generate fiscal quarter-end dates from 2023 on, with gaps. They may not align with calendar quarters."""
    months = range(rng.choice([0, 0, 1, 2]), 33, 3)
    return [
        date(2023 + month // 12, month % 12 + 1, 1) - timedelta(1)
        for month in months
        if rng.random() < 0.85
    ]


def _simulate_feed(rng: random.Random, records: list[tuple]) -> list[tuple]:
    """Assign arrival sequence numbers, duplicate some records, and return them in random order."""
    rng.shuffle(records)
    feed = [(*record, 2**33 + 7 * position) for position, record in enumerate(records)]
    feed += rng.choices(feed, k=len(feed) // 10)
    rng.shuffle(feed)
    return feed


def _generate_profiles(rng: random.Random, symbols: list) -> list[tuple]:
    names = [
        "Acme",
        "Acme",
        "Acme",
        "",
        " ",
        None,
        'Line\nbreak\t"\\ \r\n',
        "𝔔" * 100,
        "x" * 101,
    ]
    sectors = [*SECTORS[:6], "Fuels", "Fuels ", "", None, "Fresh", "𝔔" * 50, "y" * 51]
    market_caps = [None, NAN, 0, -1, 1_999_999_999, 2e9, 1e10, INF]
    profiles = [
        (symbol, rng.choice(names), rng.choice(sectors), rng.choice(market_caps))
        for symbol in symbols
        for _ in range(rng.choice([1, 2, 4]))
    ]
    return profiles + [
        ("T2", "Polled", "Fuels", rng.choice([1e9, 1e9, 3e9, None])) for _ in range(60)
    ]


def _generate_bars(rng: random.Random, symbols: list) -> list[tuple]:
    days = [
        date(2023, 8, 14),
        date(2023, 8, 15),
        date(2024, 9, 29),
        *weekdays("2025-04-28", 80),
    ]
    times = [time(0), time(16), time(2, 30), time(23, 59, 59, 999_999)]

    def make_bar(
        symbol: str | None, close: float | None, volume: float | None
    ) -> tuple:
        timestamp = (
            datetime.combine(rng.choice(days), rng.choice(times))
            if rng.random() < 0.97
            else None
        )
        return (symbol, timestamp, *rng.choices(_QUOTES, k=3), close, volume)

    bars = [
        make_bar(
            symbol, rng.choice(_QUOTES), rng.choice([0.0, 10.9, -10.9, 2e6, NAN, None])
        )
        for symbol in symbols
        for _ in range(1500 if symbol == "T2" else rng.choice([1, 15, 150]))
    ]
    overflow_cases = [
        (INF, 1.0),
        (-INF, 1.0),
        (99999999.99995, 1.0),
        (1e8, 1.0),
        (1.0, 2.0**63),
        (1.0, INF),
    ]
    return bars + [
        make_bar(symbol, *values)
        for values in overflow_cases
        for symbol in ("T2", rng.choice(symbols[:6]))
    ]


def _generate_statements(rng: random.Random, symbols: list) -> list[tuple]:
    values = [1000.005, -250.125, 40.0, 40.0, 7.9, 0.5, 0.0, 1.23455, NAN, None]
    line_items = []
    for symbol in symbols:
        quarters = [*_generate_quarters(rng)[-6:], None]
        for statement in rng.choice(
            [["income"], ["balance"], *[["income", "balance"]] * 5]
        ):
            line_items += [
                (
                    symbol,
                    statement,
                    rng.choice(_STATEMENT_ITEMS[statement]),
                    rng.choice(quarters),
                    rng.choice(values),
                )
                for _ in range(rng.choice([6, 40]))
            ]
    # Use an otherwise unused quarter to overflow EPS, book value and share count, one symbol each.
    for symbol, eps, equity, shares in (
        ("T8", 1e6, 1.0, 1.0),
        ("T9", 1.0, 1e6, 1.9),
        ("T10", 1.0, 1.0, 1e19),
    ):
        line_items += [
            (symbol, "income", "Basic EPS", date(2020, 3, 31), eps),
            (symbol, "balance", "Stockholders Equity", date(2020, 3, 31), equity),
            (symbol, "balance", "Ordinary Shares Number", date(2020, 3, 31), shares),
        ]
    return line_items + [
        (*rng.choice(line_items)[:4], outlier)
        for outlier in (1e16, 1e19, -INF, INF, 1e6, 1e6)
    ]


def _generate_earnings(rng: random.Random, symbols: list) -> list[tuple]:
    def choose_eps_text() -> str | None:
        return rng.choice(
            _EPS_TEXTS + _MISSING_VALUE_TEXTS
            if rng.random() < 0.85
            else _MALFORMED_TEXTS
        )

    reports = []
    for symbol in symbols:
        quarters = [
            f"{quarter}{rng.choice(['', ' 00:00:00', 'x'])}"
            for quarter in _generate_quarters(rng)
        ]
        quarters += ["NaT", "2025-02-30", "2025-3-31", " 2025-03-31", "", None]
        reports += [
            (symbol, rng.choice(quarters), choose_eps_text(), choose_eps_text())
            for _ in range(25)
        ]
    reports += [
        ("T11", "2020-03-31", "999999.99995", None),
        ("T12", "2020-03-31", "1e6", "n/a"),
    ]
    return reports + [
        (*rng.choice(reports)[:3], outlier)
        for outlier in ("1e6", "999999.99995", "-1e400", "999999.9999")
    ]
