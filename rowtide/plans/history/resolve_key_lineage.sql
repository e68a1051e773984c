WITH RECURSIVE moves AS (
    SELECT * FROM update_pairs WHERE old_id <> new_id
), links AS (
    SELECT m.*, (SELECT min(n.position_rank) FROM moves n
                 WHERE n.old_id = m.new_id AND n.position_rank > m.position_rank) AS successor
    FROM moves m
), walks AS (
    SELECT log_sequence, event_number, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, successor FROM links
    UNION ALL
    SELECT w.log_sequence, w.event_number, w.old_id, w.new_id, l.new_id, w.hops + 1, l.successor
    FROM walks w JOIN links l ON l.position_rank = w.successor
)
SELECT * EXCLUDE (successor) FROM walks WHERE successor IS NULL
