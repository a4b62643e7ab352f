-- Open days times the ten daily starts, without the local today's starts at or before the current minute.
WITH b AS (
  SELECT business_id,
         timezone(coalesce(timezone, 'America/Sao_Paulo'), TIMESTAMPTZ '2024-03-12 17:00:00+00') AS now_local
  FROM businesses),
d AS (
  SELECT business_id, CAST(now_local AS DATE) AS today,
         hour(now_local) * 60 + minute(now_local) AS now_minute,
         CAST(CAST(now_local AS DATE) + CAST(k AS INTEGER) AS DATE) AS booking_date
  FROM b, range(0, 20) t(k)
  WHERE dayofweek(CAST(now_local AS DATE) + CAST(k AS INTEGER)) NOT IN (0, 1)),
s AS (
  SELECT unnest(['09:00', '10:00', '11:00', '13:00', '14:00', '15:00', '16:00', '17:00', '18:00', '19:00']) AS slot_time)
SELECT d.business_id, d.booking_date, s.slot_time,
       CAST(substr(s.slot_time, 1, 2) AS INTEGER) * 60 + CAST(substr(s.slot_time, 4, 2) AS INTEGER) AS slot_minute
FROM d, s
WHERE NOT (d.booking_date = d.today
           AND CAST(substr(s.slot_time, 1, 2) AS INTEGER) * 60 + CAST(substr(s.slot_time, 4, 2) AS INTEGER) <= d.now_minute)
