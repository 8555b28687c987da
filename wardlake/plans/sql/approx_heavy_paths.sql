SELECT regexp_extract(url, '/[^?]*') AS url_path, count(*) AS approx_requests
FROM requests
WHERE contains(url, '/')
GROUP BY url_path
QUALIFY approx_requests * 500 >= sum(approx_requests) OVER ()
