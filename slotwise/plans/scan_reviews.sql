-- Reviews whose status is exactly 'approved'.
SELECT review_id, business_id, service_id, rating, comment, public_name, admin_reply, created_at, is_featured
FROM reviews
WHERE status = 'approved'
