-- First 29 approved reviews per business: featured first, then newest, then id.
SELECT business_id, review_id, CAST(pos AS INTEGER) AS pos FROM (
  SELECT business_id, review_id,
         row_number() OVER (PARTITION BY business_id
                            ORDER BY is_featured DESC NULLS FIRST, created_at DESC NULLS FIRST, review_id) AS pos
  FROM reviews WHERE status = 'approved')
WHERE pos <= 29
