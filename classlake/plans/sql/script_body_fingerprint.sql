SELECT DISTINCT script_id, md5(body) AS body_md5, sha256(lower(regexp_replace(body, '\s', '', 'g'))) AS norm_sha256 FROM scripts
