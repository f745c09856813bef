WITH {{ plans/ingestion/checked_entries }}
SELECT file_path, entry_index::INT AS entry_index, resource_type, id AS resource_id, reasons
FROM checked WHERE len(reasons) > 0
UNION ALL
SELECT file_path, -1, NULL, NULL, ['json'] FROM documents WHERE NOT readable
