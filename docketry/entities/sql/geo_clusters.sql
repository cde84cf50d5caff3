WITH RECURSIVE located AS {{entity_locations}}, near AS (
    SELECT a.ben, b.ben AS other
    FROM located a
    JOIN located b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02 AND a.ben <> b.ben
    WHERE {{haversine_km}} <= 2
), cores AS (
    SELECT ben FROM near GROUP BY ben HAVING count(*) >= 3
), reached AS (
    SELECT ben AS origin, ben FROM cores
    UNION
    SELECT origin, other FROM reached JOIN cores USING (ben) JOIN near USING (ben)
), members AS (
    SELECT ben, min(origin) AS cluster_ben, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached
    GROUP BY ben
)
SELECT
    ben,
    CASE
        WHEN ben IN (FROM cores) THEN 'core'
        WHEN cluster_ben IS NULL THEN 'noise'
        ELSE 'border'
    END AS role,
    cluster_ben, cluster_size
FROM located
LEFT JOIN members USING (ben)
