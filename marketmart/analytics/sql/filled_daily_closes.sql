-- uses: priced_bars, dim_time
WITH lives AS (
    SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM priced_bars
    GROUP BY symbol
)
SELECT lives.symbol, date_day AS trade_date, close_price, b.trade_date AS source_date,
    source_date < date_day AS is_filled
FROM lives
JOIN dim_time ON is_trading_day AND date_day BETWEEN first_day AND last_day
ASOF JOIN priced_bars AS b ON b.symbol = lives.symbol AND date_day >= b.trade_date
