WITH RECURSIVE edges AS (
    SELECT unnest([provider_a, provider_b]) AS provider_id,
           unnest([provider_b, provider_a]) AS other
    FROM ${shared_burst_providers}
),
reach AS (
    SELECT provider_id, provider_id AS reached FROM edges
    UNION
    SELECT other, reached FROM reach JOIN edges USING (provider_id) WHERE reached < other
)
SELECT provider_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, link_count
FROM (SELECT provider_id, min(reached) AS ring_id FROM reach GROUP BY provider_id)
JOIN (SELECT provider_id, count(*) AS link_count FROM edges GROUP BY ALL) USING (provider_id)
