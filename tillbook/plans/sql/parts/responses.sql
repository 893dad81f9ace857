-- The landed responses, with the body as JSON where it is well-formed.
SELECT *, CASE WHEN kind IN ('count', 'recount')
               THEN try_cast(regexp_extract(content ->> '$.metadata.total', '^[+-]?\d+(\.0*)?$')
                             AS BIGINT) END AS total,
       CASE WHEN kind = 'page' AND json_type(content) = 'ARRAY'
            THEN json_extract(content, '$[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS content FROM api_pages)
