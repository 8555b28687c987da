WITH located AS (
    SELECT
        *,
        (floor(x / 5) * 5)::INTEGER AS cell_longitude,
        (floor(y / 5) * 5)::INTEGER AS cell_latitude
    FROM (
        SELECT *, try_cast(longitude AS DOUBLE) AS x, try_cast(latitude AS DOUBLE) AS y
        FROM attacks
        WHERE regexp_full_match(longitude, '-?\d{1,3}(\.\d{1,10})?')
            AND regexp_full_match(latitude, '-?\d{1,3}(\.\d{1,10})?')
    )
    WHERE abs(x) <= 180 AND abs(y) <= 90
)
SELECT
    cell_longitude,
    cell_latitude,
    count(*) AS attacks,
    count(DISTINCT src_ip) AS attackers,
    first(geo_address ORDER BY mentions DESC, geo_address) FILTER (geo_address <> '') AS top_place
FROM (
    SELECT *, count(*) OVER (PARTITION BY cell_longitude, cell_latitude, geo_address) AS mentions
    FROM located
)
GROUP BY ALL
