-- Approved reviews per business with a reply that is not empty after cleaning.
WITH r AS (
  SELECT business_id,
         regexp_replace(regexp_replace(coalesce(admin_reply, ''), '[<>]', '', 'g'),
           '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$',
           '', 'g') AS reply
  FROM reviews WHERE status = 'approved')
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (WHERE reply <> '') AS n_replied,
       count(*) FILTER (WHERE reply <> '') / count(*) AS reply_rate
FROM r GROUP BY business_id
