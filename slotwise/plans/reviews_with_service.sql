-- Approved reviews with the title of their service, '' when unknown.
SELECT r.review_id, r.business_id, r.service_id, coalesce(s.title, '') AS service_title
FROM reviews r LEFT JOIN services s ON s.service_id = r.service_id
WHERE r.status = 'approved'
