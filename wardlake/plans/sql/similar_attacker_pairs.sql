WITH paths AS (
    SELECT *, count(*) OVER (PARTITION BY src_ip) AS size
    FROM (
        SELECT DISTINCT src_ip, regexp_extract(url, '/[^?]*') AS url_path
        FROM requests
        WHERE contains(url, '/')
    )
    QUALIFY size >= 5
)
SELECT
    a.src_ip AS src_a,
    b.src_ip AS src_b,
    count(*) AS shared_paths,
    shared_paths / (a.size + b.size - shared_paths) AS jaccard
FROM paths AS a
JOIN paths AS b ON a.url_path = b.url_path AND a.src_ip < b.src_ip
GROUP BY src_a, src_b, a.size, b.size
HAVING 5 * shared_paths >= 3 * (a.size + b.size - shared_paths)
