SELECT doc_id, len(words) AS size, (sum(len(words)) OVER (PARTITION BY source))::BIGINT AS source_size
FROM ({{ llm/document_words }})
