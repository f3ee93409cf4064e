-- Days from 2023-01-01 to 2024-06-19, each against the firm's eight same weekdays before.
WITH d AS (
    SELECT firm_id, CAST(created AS DATE) AS date, count(DISTINCT user_id) AS n FROM query_events
    WHERE firm_id IS NOT NULL AND user_id IS NOT NULL AND CAST(created AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-19'
    GROUP BY ALL
), f AS (SELECT firm_id, min(date) AS first_date FROM d GROUP BY firm_id),
g AS (
    SELECT f.firm_id, CAST(r.day AS DATE) AS date, coalesce(d.n, 0) AS n
    FROM f JOIN range(DATE '2023-01-01', DATE '2024-06-20', INTERVAL 1 DAY) r(day) ON r.day >= f.first_date
    LEFT JOIN d ON d.firm_id = f.firm_id AND d.date = CAST(r.day AS DATE)
), b AS (
    SELECT g.firm_id, g.date, g.n, median(e.n) AS expected, list(e.n) AS baseline
    FROM g JOIN g e ON e.firm_id = g.firm_id AND e.date < g.date AND e.date >= g.date - 56 AND dayofweek(e.date) = dayofweek(g.date)
    GROUP BY ALL HAVING count(*) = 8
), s AS (
    SELECT *, greatest(1, sqrt(expected), 1.5 * list_median(list_transform(baseline, lambda x: abs(x - expected)))) AS spread FROM b
)
SELECT CAST(firm_id AS VARCHAR) AS firm_id, date, n AS active_users, expected AS expected_users, (n - expected) / spread AS score
FROM s WHERE abs((n - expected) / spread) >= 4
