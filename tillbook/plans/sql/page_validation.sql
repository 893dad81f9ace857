SELECT response_id, resource, kind,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN content IS NULL THEN 'malformed'
            WHEN total IS NOT NULL THEN 'count'
            WHEN len(elements) = 0 THEN 'empty'
            WHEN len(elements) > 0 THEN 'documents'
            ELSE 'error' END AS verdict,
       coalesce(len(elements), 0)::INT AS doc_count
FROM ${responses}
