WITH {{ plans/sequences/coded_events }}
SELECT * FROM tokens
UNION ALL SELECT 0, '[PAD]', 0, 0
UNION ALL SELECT count(*)::INT + 1, '[MASK]', 0, 0 FROM tokens
