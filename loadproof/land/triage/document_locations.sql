WITH named AS (
    SELECT document_id, file_name, document_id || '_' || file_name AS name,
        ltrim(regexp_replace(folder || '/', '[\\/]+', '/', 'g'), '/') AS place
    FROM document_register
)
SELECT document_id AS record_id, place || name AS expected_path,
    coalesce(
        (SELECT min(path) FROM stored_file WHERE path = place || name),
        (SELECT min(path) FROM stored_file WHERE split_part(path, '/', -1) = name),
        (SELECT min(path) FROM stored_file WHERE path = place || file_name)
    ) AS found_path
FROM named
