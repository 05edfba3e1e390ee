WITH RECURSIVE links AS (
    SELECT DISTINCT shopper_id, device_id FROM shop_events WHERE shopper_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.shopper_id AS near, b.shopper_id AS far
    FROM links a JOIN links b USING (device_id)
), reached(origin, shopper_id) AS (
    SELECT shopper_id, shopper_id FROM links
    UNION
    SELECT origin, far FROM reached JOIN neighbours ON near = shopper_id WHERE far > origin
), members AS (
    SELECT shopper_id, min(origin) AS cluster_id FROM reached GROUP BY shopper_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT shopper_id) AS shopper_count,
           count(DISTINCT device_id) AS device_count
    FROM members JOIN links USING (shopper_id)
    GROUP BY cluster_id
)
SELECT shopper_id, cluster_id, shopper_count, device_count
FROM members JOIN clusters USING (cluster_id)
