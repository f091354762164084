-- uses: earlier_indicators AS econ_indicators, fct_econ_readings
SELECT * FROM fct_econ_readings
