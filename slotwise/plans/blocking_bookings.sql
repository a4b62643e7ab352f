-- Current bookings occupying time at 2024-03-12 17:00 UTC, with their minute intervals.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings)
  WHERE rn = 1),
h AS (
  SELECT c.*, coalesce(nullif(b.pending_hold_minutes, 0), 15) AS hold,
         CASE WHEN regexp_matches(c.slot_time, '^[0-9]{1,2}:[0-9]{2}$')
              THEN CAST(split_part(c.slot_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(c.slot_time, ':', 2) AS INTEGER)
         END AS start_minute
  FROM cur c LEFT JOIN businesses b USING (business_id))
SELECT booking_id, business_id, booking_date, start_minute,
       CASE WHEN start_minute IS NOT NULL
            THEN CAST(least(start_minute + coalesce(nullif(duration_minutes, 0), 1), 1440) AS INTEGER) END AS end_minute, status
FROM h
WHERE status = 'confirmed'
   OR (status = 'pending' AND TIMESTAMPTZ '2024-03-12 17:00:00+00' < created_at + to_minutes(CAST(hold AS BIGINT)))
