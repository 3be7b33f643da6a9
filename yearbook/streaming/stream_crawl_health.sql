SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS responses,
       count(*) FILTER (status < 400 AND html IS NOT NULL) AS good,
       count(*) FILTER (status >= 400) AS http_errors,
       count(*) FILTER (status IS NULL OR (status < 400 AND html IS NULL)) AS no_answer
FROM country_pages
GROUP BY ALL
