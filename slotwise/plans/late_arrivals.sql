-- Per business and UTC event date: events, those over 600 s late, and the greatest lateness.
WITH e AS (
  SELECT DISTINCT ON (event_id) business_id, CAST(timezone('UTC', ts) AS DATE) AS event_date,
         (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lateness
  FROM session_events)
SELECT business_id, event_date, count(*) AS n_events,
       count(*) FILTER (WHERE lateness > 600) AS n_late,
       count(*) FILTER (WHERE lateness > 600) / count(*) AS late_share,
       max(lateness) AS max_lateness_s
FROM e GROUP BY business_id, event_date
