-- Active live services with their catalog columns.
SELECT service_id, business_id, title, category, description, duration_minutes, price, is_active, sort_order
FROM services
WHERE is_active
