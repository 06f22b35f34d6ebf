WITH metrics AS MATERIALIZED @metrics_by_snapshot(@input),
sorted AS (
    SELECT snapshot,
           list_sort(list(recency)) AS r,
           list_sort(list(frequency)) AS f,
           list_sort(list(monetary) FILTER (monetary IS NOT NULL)) AS m
    FROM metrics
    GROUP BY snapshot
),
cuts AS (
    SELECT snapshot,
           r[ceil(q * len(r) / 4)::BIGINT] AS r_cut,
           f[ceil(q * len(f) / 4)::BIGINT] AS f_cut,
           m[ceil(q * len(m) / 4)::BIGINT] AS m_cut
    FROM (SELECT *, unnest([1, 2, 3]) AS q FROM sorted)
),
tiers AS (
    SELECT metrics.*,
           (1 + count(*) FILTER (recency <= r_cut))::INTEGER AS r_tier,
           (4 - count(*) FILTER (frequency <= f_cut))::INTEGER AS f_tier,
           (4 - count(*) FILTER (monetary <= m_cut))::INTEGER AS m_tier
    FROM metrics JOIN cuts USING (snapshot)
    GROUP BY ALL
)
SELECT *, concat(r_tier, f_tier, m_tier) AS rfm_score,
       -- The segment names and their scores.
       CASE WHEN rfm_score = '444' THEN 'Best Customers'
            WHEN rfm_score IN ('441', '442') THEN 'High Spending New Customers'
            WHEN rfm_score IN ('443', '434', '433', '424') THEN 'Low-Spending Active Loyal Customer'
            WHEN rfm_score IN ('144', '134', '124', '123') THEN 'Churned Best Customers'
            ELSE 'Others' END AS rfm_segment
FROM tiers
