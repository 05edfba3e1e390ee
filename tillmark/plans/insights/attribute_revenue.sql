WITH unique_events AS (
    SELECT DISTINCT * FROM shop_events
), clicks AS (
    SELECT *, CASE WHEN try(json_type(props)) = 'OBJECT' THEN props END AS document,
           CASE WHEN json_type(document, '$.campaign') = 'VARCHAR'
                THEN document ->> '$.campaign' END AS campaign
    FROM unique_events WHERE event_type = 'click'
), shares AS (
    SELECT sale.event_ts::DATE AS sale_date, click.event_id IS NULL AS is_direct, campaign,
           1 / count(*) OVER (PARTITION BY sale.event_id) AS share,
           coalesce(sale.amount_cents, 0) AS worth
    FROM unique_events sale
    LEFT JOIN clicks click
      ON click.shopper_id = sale.shopper_id
     AND click.event_ts BETWEEN sale.event_ts - INTERVAL 168 HOURS AND sale.event_ts
    WHERE sale.event_type = 'purchase'
)
SELECT sale_date, is_direct, campaign, sum(share) AS credited_sales,
       sum(share * worth) AS credited_cents
FROM shares GROUP BY ALL
