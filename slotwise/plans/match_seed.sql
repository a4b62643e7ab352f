-- Seed row of least position matching an active service by id or exact title.
SELECT s.business_id, s.service_id,
       (SELECT z.seed_id FROM seed_services z
        WHERE z.seed_id = s.service_id OR z.title = s.title
        ORDER BY z.seed_pos, z.seed_id LIMIT 1) AS seed_id
FROM services s
WHERE s.is_active
