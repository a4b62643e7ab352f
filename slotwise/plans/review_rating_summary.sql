-- Approved reviews per business: count, featured count, mean displayed rating (null and 0 count as 5).
SELECT business_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE is_featured) AS n_featured,
       avg(CASE WHEN rating IS NULL OR rating = 0 THEN 5 ELSE rating END) AS mean_rating
FROM reviews WHERE status = 'approved'
GROUP BY business_id
