SELECT * FROM stock_prices WHERE loaded_at < TIMESTAMP '2026-05-01'
