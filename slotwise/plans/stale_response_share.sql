-- Per business and UTC issue date: answers, stale answers and failed answers.
WITH a AS (SELECT DISTINCT ON (session_id, request_seq) * FROM availability_requests),
ans AS (
  SELECT x.*, EXISTS (SELECT 1 FROM a y WHERE y.session_id = x.session_id AND y.request_seq > x.request_seq
                      AND y.issued_at <= x.responded_at) AS stale
  FROM a x WHERE x.kind = 'slots' AND x.responded_at IS NOT NULL)
SELECT business_id, CAST(timezone('UTC', issued_at) AS DATE) AS issued_date, count(*) AS n_answers,
       count(*) FILTER (WHERE stale) AS n_stale, count(*) FILTER (WHERE stale) / count(*) AS stale_share,
       count(*) FILTER (WHERE failed) AS n_failed
FROM ans GROUP BY ALL
