-- Offered times of answered lookups that had not passed, in the business's zone, when the answer arrived.
WITH a AS (
  SELECT DISTINCT ON (session_id, request_seq) x.*,
         timezone(coalesce(b.timezone, 'America/Sao_Paulo'), x.responded_at) AS now_local
  FROM availability_requests x LEFT JOIN businesses b USING (business_id)
  WHERE x.slots IS NOT NULL),
e AS (SELECT session_id, request_seq, business_id, booking_date, now_local, unnest(slots) AS slot_time FROM a)
SELECT DISTINCT session_id, request_seq, business_id, booking_date, slot_time
FROM e
WHERE slot_time IS NOT NULL AND slot_time <> ''
  AND NOT coalesce(
    booking_date = CAST(now_local AS DATE)
    AND regexp_matches(slot_time, '^[0-9]{1,2}:[0-9]{2}$')
    AND CAST(split_part(slot_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(slot_time, ':', 2) AS INTEGER)
        <= hour(now_local) * 60 + minute(now_local), false)
