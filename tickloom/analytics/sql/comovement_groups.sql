WITH RECURSIVE returns AS (
    SELECT *, date_trunc('week', datetime)::DATE AS week_start FROM {minute_returns}
), links AS (
    SELECT own.week_start, own.commodity_id AS reached, peer.commodity_id AS peer_id
    FROM returns AS own JOIN returns AS peer USING (datetime)
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(own.r) < max(own.r) AND min(peer.r) < max(peer.r) AND corr(own.r, peer.r) >= 0.5
), reachable AS (
    SELECT week_start, commodity_id, commodity_id AS reached FROM returns
    UNION
    SELECT week_start, commodity_id, peer_id FROM reachable JOIN links USING (week_start, reached)
)
SELECT week_start, commodity_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
