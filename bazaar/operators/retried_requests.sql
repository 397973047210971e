-- Requests repeating an earlier identical request within 10 seconds.
SELECT r.seq, MIN(o.seq) AS original_seq, r.route
FROM api_requests r JOIN api_requests o
  ON o.seq < r.seq AND o.route = r.route AND o.actor_id IS NOT DISTINCT FROM r.actor_id
 AND o.path_id IS NOT DISTINCT FROM r.path_id AND o.body IS NOT DISTINCT FROM r.body
 AND abs(epoch(o.ts) - epoch(r.ts)) <= 10
GROUP BY r.seq, r.route
