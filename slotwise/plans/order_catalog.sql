-- Display position of each active service within its business.
SELECT business_id, service_id,
       CAST(row_number() OVER (PARTITION BY business_id
                               ORDER BY sort_order ASC NULLS LAST, title ASC NULLS LAST, service_id) AS INTEGER) AS pos
FROM services
WHERE is_active
