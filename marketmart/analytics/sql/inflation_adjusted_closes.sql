-- uses: priced_bars, readings
WITH levels AS (FROM readings WHERE series_id = 'PRICES_M' AND observation_value > 0),
latest AS (SELECT arg_max(observation_value, observation_date) FROM levels)
SELECT symbol, trade_date, close_price, observation_value AS price_level,
    close_price::DOUBLE * (FROM latest) / observation_value AS real_close
FROM priced_bars
ASOF LEFT JOIN levels ON trade_date >= observation_date
