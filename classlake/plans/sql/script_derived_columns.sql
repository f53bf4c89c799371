SELECT script_id, learner_id, task_id, path, committed_at, pushed_at, body AS sql_text,
       CAST(octet_length(encode(body)) AS INTEGER) AS byte_size,
       CAST(1 + length(body) - length(replace(body, chr(10), '')) AS INTEGER) AS line_count,
       regexp_replace(lower(trim(path)), '^student-sql/', '') AS path_norm
FROM scripts
