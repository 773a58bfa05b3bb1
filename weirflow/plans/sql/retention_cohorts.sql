WITH cohorts AS (
    SELECT
        appsflyer_id, event_at::DATE AS cohort_date,
        count(*) OVER (PARTITION BY event_at::DATE) AS cohort_size
    FROM {{ installs }}
),
days AS (
    SELECT
        cohort_date, (event_at::DATE - cohort_date)::INTEGER AS day_no, cohort_size,
        count(DISTINCT appsflyer_id) AS active,
        coalesce(sum(revenue), 0) AS earned
    FROM {{ distinct_events }} JOIN cohorts USING (appsflyer_id)
    WHERE event_at::DATE >= cohort_date
    GROUP BY ALL
)
SELECT
    cohort_date, day_no, cohort_size, active,
    active / cohort_size AS retention,
    sum(earned) OVER (PARTITION BY cohort_date ORDER BY day_no)::DECIMAL(28, 6) AS revenue_to_date
FROM days
