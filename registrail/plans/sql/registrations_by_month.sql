WITH months AS (
    SELECT country, month_start, count(*) AS registered
    FROM (
        SELECT country, date_trunc('month', min(registration_date))::DATE AS month_start
        FROM businesses GROUP BY country, registration_number
    )
    WHERE month_start IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, (sum(m.registered) OVER (PARTITION BY m.country ORDER BY m.month_start))::BIGINT AS running_total,
       coalesce(earlier.registered, 0) AS year_before
FROM months m
LEFT JOIN months earlier
  ON earlier.country = m.country AND earlier.month_start = m.month_start - INTERVAL 1 YEAR
