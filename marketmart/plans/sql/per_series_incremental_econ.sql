-- uses: continued_econ_build, first_econ_build
SELECT c.*, CASE WHEN f.series_id IS NULL THEN 2 ELSE 1 END AS run_no
FROM continued_econ_build AS c
LEFT JOIN first_econ_build AS f USING (series_id, observation_date)
