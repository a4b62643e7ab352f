-- Flags on every live service row whose values force seed values or defaults.
WITH f AS (
  SELECT s.service_id, s.business_id,
         s.duration_minutes IS NULL OR s.duration_minutes <= 0 AS missing_duration,
         s.price IS NULL AS missing_price,
         s.category IS NULL OR regexp_matches(s.category,
           '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$') AS blank_category,
         s.title IS NULL OR s.title = '' AS missing_title,
         s.title IS NOT NULL AND (SELECT count(*) FROM services o WHERE o.business_id = s.business_id AND o.title = s.title) > 1 AS duplicate_title,
         NOT coalesce(s.is_active, false) AS inactive
  FROM services s)
SELECT *, missing_duration OR missing_price OR blank_category OR missing_title OR duplicate_title AS any_issue FROM f
