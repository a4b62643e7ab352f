-- Sessions with a lost slot: conflicts, the first one, and the first later success.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM session_events),
c AS (
  SELECT session_id, min(business_id) AS business_id, count(*) AS n_conflicts,
         arg_min(ts, (ts, event_id)) AS first_ts, min((ts, event_id)) AS first_ord
  FROM e WHERE action = 'booking_conflicted' GROUP BY session_id),
r AS (
  SELECT c.session_id, min(e.ts) AS recovered_at
  FROM c JOIN e ON e.session_id = c.session_id AND e.action = 'booking_succeeded' AND (e.ts, e.event_id) > c.first_ord
  GROUP BY c.session_id)
SELECT c.session_id, c.business_id, c.n_conflicts, c.first_ts AS first_conflict_ts,
       r.recovered_at IS NOT NULL AS recovered,
       (epoch_us(r.recovered_at) - epoch_us(c.first_ts)) / 60000000.0 AS minutes_to_recover
FROM c LEFT JOIN r USING (session_id)
