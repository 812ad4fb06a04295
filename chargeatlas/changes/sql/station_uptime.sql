SELECT station_id, sum(seconds) AS listed_seconds, sum(if(operative_groups > 0, seconds, 0)) AS up_seconds,
       up_seconds / listed_seconds AS uptime_share, weighted_avg(operative_kw, seconds) AS mean_operative_kw
FROM versions_in_year
GROUP BY 1
