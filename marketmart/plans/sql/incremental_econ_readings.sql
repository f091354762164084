-- uses: first_econ_build, recent_econ_build
WITH mark AS (SELECT max(observation_date) FROM first_econ_build)
SELECT *, 1 AS run_no FROM first_econ_build WHERE (FROM mark) IS NOT NULL
UNION ALL
SELECT *, 2 FROM recent_econ_build WHERE observation_date > (FROM mark) OR (FROM mark) IS NULL
