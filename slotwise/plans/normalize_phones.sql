-- Brazilian phone mask (2, 5 and 4 digits) of every request, and whether it has at least 14 characters.
WITH r AS (
  SELECT DISTINCT ON (request_id) request_id, customer_phone,
         regexp_replace(coalesce(customer_phone, ''), '[^0-9]', '', 'g') AS digits
  FROM booking_requests),
m AS (
  SELECT *, CASE WHEN substr(digits, 3, 5) = '' THEN substr(digits, 1, 2)
                 ELSE '(' || substr(digits, 1, 2) || ') ' || substr(digits, 3, 5)
                      || CASE WHEN substr(digits, 8, 4) <> '' THEN '-' || substr(digits, 8, 4) ELSE '' END
            END AS masked_phone
  FROM r)
SELECT request_id, customer_phone, CAST(length(digits) AS INTEGER) AS n_digits, masked_phone,
       length(masked_phone) >= 14 AS is_valid
FROM m
