-- uses: merged_readings AS stg_econ_indicators, fct_econ_readings
SELECT * FROM fct_econ_readings
