SELECT *, least(30, total - start)::INT AS expected_docs
FROM (SELECT run_id, resource, unnest(range(start, total, 30)) AS start, total
      FROM ${collection_sizes})
