-- Open days (no Sunday or Monday) of the 20 days from each business's local today at 2024-03-12 17:00 UTC.
WITH b AS (
  SELECT business_id,
         CAST(timezone(coalesce(timezone, 'America/Sao_Paulo'), TIMESTAMPTZ '2024-03-12 17:00:00+00') AS DATE) AS today
  FROM businesses),
d AS (
  SELECT business_id, CAST(today + CAST(k AS INTEGER) AS DATE) AS booking_date
  FROM b, range(0, 20) t(k)
  WHERE dayofweek(today + CAST(k AS INTEGER)) NOT IN (0, 1))
SELECT business_id, booking_date,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY booking_date) - 1 AS INTEGER) AS day_index,
       day(booking_date) AS day,
       ['dom', 'seg', 'ter', 'qua', 'qui', 'sex', 'sáb'][dayofweek(booking_date) + 1] AS weekday,
       ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][month(booking_date)] AS month
FROM d
