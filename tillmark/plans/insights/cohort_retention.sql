WITH bought AS (
    SELECT shopper_id, date_trunc('week', placed_ts)::DATE AS bought_week,
           min(date_trunc('week', placed_ts)::DATE) OVER (PARTITION BY shopper_id) AS cohort_week
    FROM purchases
    WHERE shopper_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
), sizes AS (
    SELECT cohort_week, count(DISTINCT shopper_id) AS cohort_size FROM bought GROUP BY ALL
)
SELECT cohort_week, ((bought_week - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT shopper_id) AS active_shoppers, cohort_size,
       active_shoppers / cohort_size AS retention
FROM bought JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_size
