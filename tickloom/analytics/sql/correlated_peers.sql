WITH returns AS {minute_returns}, pairs AS (
    SELECT own.commodity_id, peer.commodity_id AS peer_id, count(*) AS shared_minutes,
           round(corr(own.r, peer.r), 12) AS correlation
    FROM returns AS own JOIN returns AS peer ON peer.datetime = own.datetime AND peer.commodity_id != own.commodity_id
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(own.r) < max(own.r) AND min(peer.r) < max(peer.r)
)
SELECT commodity_id, peer_id,
       (row_number() OVER (PARTITION BY commodity_id ORDER BY correlation DESC, peer_id))::INT AS peer_rank,
       shared_minutes, correlation
FROM pairs
QUALIFY peer_rank <= 5
