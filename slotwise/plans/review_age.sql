-- Whole elapsed days from creation to 2024-03-12 17:00 UTC, with the Portuguese age label.
WITH d AS (
  SELECT review_id,
         CASE WHEN created_at IS NOT NULL THEN
           CAST(greatest(floor((epoch_us(TIMESTAMPTZ '2024-03-12 17:00:00+00') - epoch_us(created_at)) / 86400000000.0), 0) AS BIGINT)
         END AS days
  FROM reviews)
SELECT review_id, days,
  CASE WHEN days IS NULL THEN 'recentemente'
       WHEN days = 0 THEN 'hoje'
       WHEN days = 1 THEN 'ontem'
       WHEN days < 30 THEN 'há ' || days || ' dias'
       WHEN days < 365 THEN CASE WHEN days // 30 = 1 THEN 'há 1 mês' ELSE 'há ' || (days // 30) || ' meses' END
       ELSE CASE WHEN days // 365 = 1 THEN 'há 1 ano' ELSE 'há ' || (days // 365) || ' anos' END
  END AS label
FROM d
