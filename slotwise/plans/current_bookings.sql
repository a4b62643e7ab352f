-- Latest version of every booking in the change log.
SELECT booking_id, business_id, service_id, booking_date, slot_time, duration_minutes, status,
       customer_name, customer_phone, customer_notes, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings)
WHERE rn = 1
