-- uses: load_econ_indicators
SELECT *, TIMESTAMP '2026-07-07 18:00:00' AS loaded_at FROM load_econ_indicators
