-- Per business and open day at 2024-03-12 17:00 UTC: candidate starts, those inside a blocking booking, bookings.
WITH b AS (
  SELECT business_id, coalesce(nullif(pending_hold_minutes, 0), 15) AS hold,
         timezone(coalesce(timezone, 'America/Sao_Paulo'), TIMESTAMPTZ '2024-03-12 17:00:00+00') AS now_local
  FROM businesses),
days AS (
  SELECT business_id, CAST(now_local AS DATE) AS today, hour(now_local) * 60 + minute(now_local) AS now_minute,
         CAST(CAST(now_local AS DATE) + CAST(k AS INTEGER) AS DATE) AS booking_date
  FROM b, range(0, 20) t(k)
  WHERE dayofweek(CAST(now_local AS DATE) + CAST(k AS INTEGER)) NOT IN (0, 1)),
slots AS (
  SELECT d.business_id, d.booking_date, m.slot_minute
  FROM days d, (SELECT unnest([540, 600, 660, 780, 840, 900, 960, 1020, 1080, 1140]) AS slot_minute) m
  WHERE NOT (d.booking_date = d.today AND m.slot_minute <= d.now_minute)),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS rn FROM bookings)
  WHERE rn = 1),
blk AS (
  SELECT c.business_id, c.booking_date,
         CASE WHEN regexp_matches(c.slot_time, '^[0-9]{1,2}:[0-9]{2}$')
              THEN CAST(split_part(c.slot_time, ':', 1) AS INTEGER) * 60 + CAST(split_part(c.slot_time, ':', 2) AS INTEGER)
         END AS a, coalesce(nullif(c.duration_minutes, 0), 1) AS len
  FROM cur c LEFT JOIN b USING (business_id)
  WHERE c.status = 'confirmed'
     OR (c.status = 'pending'
         AND TIMESTAMPTZ '2024-03-12 17:00:00+00' < c.created_at + to_minutes(CAST(coalesce(b.hold, 15) AS BIGINT))))
SELECT business_id, booking_date, n_candidates, n_blocked,
       CASE WHEN n_candidates > 0 THEN n_blocked / n_candidates END AS share_blocked, n_bookings
FROM (
SELECT d.business_id, d.booking_date,
       (SELECT count(*) FROM slots s WHERE s.business_id = d.business_id AND s.booking_date = d.booking_date) AS n_candidates,
       (SELECT count(*) FROM slots s WHERE s.business_id = d.business_id AND s.booking_date = d.booking_date
          AND EXISTS (SELECT 1 FROM blk x WHERE x.business_id = s.business_id AND x.booking_date = s.booking_date
                      AND x.a <= s.slot_minute AND s.slot_minute < least(x.a + x.len, 1440))) AS n_blocked,
       (SELECT count(*) FROM blk x WHERE x.business_id = d.business_id AND x.booking_date = d.booking_date) AS n_bookings
FROM days d)
