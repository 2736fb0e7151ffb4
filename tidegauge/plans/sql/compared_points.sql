-- uses: banded_points
WITH to_compare AS (SELECT * FROM banded_points)
SELECT * FROM {compared}
