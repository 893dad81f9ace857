-- Every element of every page that is a JSON array.
SELECT *, try_cast(regexp_extract(doc ->> 'id', '^[+-]?\d+(\.0*)?$') AS BIGINT) AS id
FROM (SELECT response_id, run_id, resource, start, unnest(elements) AS doc,
             (generate_subscripts(elements, 1) - 1)::INT AS position
      FROM ${responses})
