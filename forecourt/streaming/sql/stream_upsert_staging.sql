WITH $latest
SELECT * EXCLUDE (arrival_id, sent_at), arrival_id, sent_at FROM latest
