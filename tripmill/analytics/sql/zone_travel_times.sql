-- uses: fct_trips
WITH RECURSIVE legs AS (
    SELECT pickup_zone_key AS from_zone_key, dropoff_zone_key AS to_zone_key,
        list_sort(list(date_diff('second', pickup_at, dropoff_at)))[(count(*) + 1) // 2]
            AS direct_seconds
    FROM fct_trips WHERE pickup_zone_key != dropoff_zone_key GROUP BY ALL HAVING count(*) >= 3
), best(from_zone_key, to_zone_key, best_seconds) USING KEY (from_zone_key, to_zone_key) AS (
    FROM legs
    UNION ALL
    SELECT best.from_zone_key, legs.to_zone_key, min(best.best_seconds + direct_seconds)
    FROM best
    JOIN legs ON legs.from_zone_key = best.to_zone_key AND legs.to_zone_key != best.from_zone_key
    LEFT JOIN recurring.best AS known
        ON known.from_zone_key = best.from_zone_key AND known.to_zone_key = legs.to_zone_key
    WHERE ifnull(best.best_seconds + direct_seconds < known.best_seconds, true)
    GROUP BY ALL
)
FROM best LEFT JOIN legs USING (from_zone_key, to_zone_key)
