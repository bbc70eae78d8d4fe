SELECT lower(guid) AS guid, count(*) AS estimated_swipes, (sum(count(*)) OVER ())::BIGINT AS total_swipes
FROM swipes
WHERE guid IS NOT NULL
GROUP BY lower(guid)
QUALIFY estimated_swipes * 1000 >= total_swipes
