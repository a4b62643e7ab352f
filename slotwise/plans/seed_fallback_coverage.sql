-- Per business: whether its catalog and review feed fall back to the seed lists, and why.
WITH s AS (SELECT business_id, count(*) AS n, count(*) FILTER (WHERE is_active) AS a FROM services GROUP BY 1),
r AS (SELECT business_id, count(*) AS n, count(*) FILTER (WHERE status = 'approved') AS a FROM reviews GROUP BY 1)
SELECT b.business_id, coalesce(s.n, 0) AS n_services, coalesce(s.a, 0) AS n_active_services,
       coalesce(s.a, 0) = 0 AS catalog_from_seed,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'no_services' WHEN coalesce(s.a, 0) = 0 THEN 'none_active' END AS catalog_reason,
       coalesce(r.a, 0) AS n_approved_reviews, coalesce(r.a, 0) = 0 AS feed_from_seed,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'no_reviews' WHEN coalesce(r.a, 0) = 0 THEN 'none_approved' END AS feed_reason
FROM businesses b LEFT JOIN s USING (business_id) LEFT JOIN r USING (business_id)
