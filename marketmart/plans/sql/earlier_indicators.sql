SELECT * FROM econ_indicators WHERE loaded_at < TIMESTAMP '2026-05-01'
