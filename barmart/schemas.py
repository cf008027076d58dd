"""Column groups and the declared schemas of the input tables."""

PRICES = ("open", "high", "low", "close")
VALUES = (*PRICES, "volume")
BAR_KEY = ("ticker", "date")
SNAPSHOT_KEY = ("watchlist_id", "snapshot_date", "ticker")
BAR_COLUMNS = ("date", "ticker", *VALUES)
MART_COLUMNS = (*BAR_COLUMNS, "daily_return", "price_range", "ingestion_timestamp")

# Ticker of the default market benchmark; callers can override it.
MARKET_INDEX = "^QZVIDX"

# Sort keys for deduplication: when a bar has multiple rows, the last in this order is current.
LOAD_ORDER = ("ingestion_timestamp", "bar_id")
LANDING_ORDER = ("snapshot_date", "file_path", "line_no")

# Snapshots, the processed store and the raw table capitalize the base columns. Listed in snapshot order.
STORED_NAMES = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "ticker": "Ticker",
}
WORKING_NAMES = {stored: working for working, stored in STORED_NAMES.items()}

FACT_SCHEMA = (
    "date date, ticker string, open double, high double, low double, close double, volume double, "
    "daily_return double, price_range double, ingestion_timestamp timestamp_ntz"
)
SUMMARY_SCHEMA = (
    "ticker string, total_trading_days bigint, avg_daily_return double, max_daily_return double, "
    "min_daily_return double, avg_volume double, all_time_high double, all_time_low double"
)

REPLY_FIELDS = (
    "error_text string, column_labels array<struct<field_name: string, symbol: string>>, "
    "bars array<struct<trade_date: date, cells: array<double>>>"
)

TABLE_SCHEMAS = {
    "daily_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume double, ingestion_timestamp timestamp_ntz"
    ),
    "raw_bars": (
        "file_path string, line_no bigint, watchlist_id bigint, snapshot_date date, trade_date string, "
        "open_price string, high_price string, low_price string, close_price string, volume string, "
        "ticker string"
    ),
    "snapshot_files": "file_path string, modified_at timestamp_ntz, csv_text string",
    "fetch_requests": (
        "request_id bigint, watchlist_id bigint, run_ts timestamp_ntz, list_position bigint, "
        "ticker string, start_date date, end_date date, requested_at timestamp_ntz"
    ),
    "provider_replies": f"request_id bigint, received_at timestamp_ntz, {REPLY_FIELDS}",
    "run_log": (
        "watchlist_id bigint, run_timestamp string, successful_tickers string, failed_tickers string, "
        "total_fetched bigint, total_failed bigint"
    ),
    "watchlists": "watchlist_id bigint, list_position bigint, ticker string, start_date date",
    "listings": (
        "ticker string, company_name string, venue string, sector string, industry_id bigint, "
        "listed_on date, delisted_on date"
    ),
    "corporate_actions": "action_id bigint, ticker string, ex_date date, action_type string, amount double",
    "ticker_changes": "change_id bigint, old_ticker string, new_ticker string, effective_date date",
    "trading_days": "session_date date",
}
