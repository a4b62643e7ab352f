-- Answered slot lookups that no later-numbered request of the session overtook before they arrived.
WITH a AS (SELECT DISTINCT ON (session_id, request_seq) * FROM availability_requests)
SELECT x.session_id, x.request_seq, x.business_id, x.service_id, x.booking_date, x.responded_at, x.failed, x.slots
FROM a x
WHERE x.kind = 'slots' AND x.responded_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM a y WHERE y.session_id = x.session_id AND y.request_seq > x.request_seq
                  AND y.issued_at <= x.responded_at)
