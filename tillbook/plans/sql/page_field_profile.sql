WITH docs AS (
    SELECT *, count(*) OVER (PARTITION BY resource) AS all_documents
    FROM ${page_elements} WHERE json_type(doc) = 'OBJECT'
), fields AS (
    SELECT resource, all_documents, entry.key AS field,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type
    FROM docs, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY response_id, position, field ORDER BY entry.id DESC) = 1
)
SELECT resource, field, json_type, count(*) AS documents,
       (all_documents - sum(count(*)) OVER (PARTITION BY resource, field))::BIGINT AS absent
FROM fields GROUP BY resource, field, json_type, all_documents
