-- Times each answered lookup showed: its non-blank offers, or the unexpired template when it failed.
WITH a AS (
  SELECT DISTINCT ON (session_id, request_seq) x.*,
         timezone(coalesce(b.timezone, 'America/Sao_Paulo'), x.responded_at) AS now_local
  FROM availability_requests x LEFT JOIN businesses b USING (business_id)
  WHERE x.kind = 'slots' AND x.responded_at IS NOT NULL),
s AS (
  SELECT *, coalesce(failed, false) OR service_id IS NULL AS is_fallback,
         CASE WHEN coalesce(failed, false) OR service_id IS NULL THEN
           list_filter(['09:00', '10:00', '11:00', '13:00', '14:00', '15:00', '16:00', '17:00', '18:00', '19:00'],
             lambda t: NOT (booking_date IS NOT DISTINCT FROM CAST(now_local AS DATE)
                       AND CAST(substr(t, 1, 2) AS INTEGER) * 60 + CAST(substr(t, 4, 2) AS INTEGER)
                           <= hour(now_local) * 60 + minute(now_local)))
         ELSE list_filter(coalesce(slots, []), lambda x: x IS NOT NULL AND x <> '') END AS shown
  FROM a)
SELECT session_id, request_seq, business_id, booking_date, shown, is_fallback,
       NOT is_fallback AND len(shown) = 0 AS is_full
FROM s
