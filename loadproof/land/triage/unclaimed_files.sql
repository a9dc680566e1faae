SELECT path, max(size_bytes) AS size_bytes, document_id
FROM stored_file
ANTI JOIN ${document_locations} ON path = found_path
LEFT JOIN document_register ON starts_with(split_part(path, '/', -1), document_id || '_')
WHERE path IS NOT NULL
GROUP BY path, document_id
