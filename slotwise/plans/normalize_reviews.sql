-- Display record of every approved review, valued at 2024-03-12 17:00 UTC; defaults apply before cleaning.
WITH a AS (
  SELECT r.*, coalesce(s.title, '') AS service_title,
         CASE WHEN r.created_at IS NOT NULL THEN
           CAST(greatest(floor((epoch_us(TIMESTAMPTZ '2024-03-12 17:00:00+00') - epoch_us(r.created_at)) / 86400000000.0), 0) AS BIGINT)
         END AS days
  FROM reviews r LEFT JOIN services s ON s.service_id = r.service_id
  WHERE r.status = 'approved')
SELECT review_id, business_id,
  CASE WHEN public_name IS NULL OR public_name = '' THEN 'Cliente'
       ELSE regexp_replace(regexp_replace(public_name, '[<>]', '', 'g'),
         '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')
  END AS name,
  CASE WHEN service_title = '' THEN 'Avaliação verificada' ELSE service_title END AS meta,
  CASE WHEN days IS NULL THEN 'recentemente'
       WHEN days = 0 THEN 'hoje'
       WHEN days = 1 THEN 'ontem'
       WHEN days < 30 THEN 'há ' || days || ' dias'
       WHEN days < 365 THEN CASE WHEN days // 30 = 1 THEN 'há 1 mês' ELSE 'há ' || (days // 30) || ' meses' END
       ELSE CASE WHEN days // 365 = 1 THEN 'há 1 ano' ELSE 'há ' || (days // 365) || ' anos' END
  END AS time,
  CAST(CASE WHEN rating IS NULL OR rating = 0 THEN 5 ELSE rating END AS INTEGER) AS rating,
  CASE WHEN comment IS NULL OR comment = '' THEN 'Avaliação 5 estrelas sem comentário público.'
       ELSE regexp_replace(regexp_replace(comment, '[<>]', '', 'g'),
         '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')
  END AS text,
  regexp_replace(regexp_replace(coalesce(admin_reply, ''), '[<>]', '', 'g'),
    '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS owner_reply
FROM a
