WITH named AS (SELECT feed, record, unnest(list_distinct(json_keys(record))) AS field_name FROM landed_records),
kinds AS (
    SELECT feed, field_name,
           CASE json_type(record, '/' || field_name)
                WHEN 'NULL' THEN NULL
                WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean'
                WHEN 'OBJECT' THEN 'struct'
                WHEN 'ARRAY' THEN 'array'
                WHEN 'DOUBLE' THEN 'double'
                ELSE if(TRY_CAST(json_extract_string(record, '/' || field_name) AS BIGINT) IS NULL, 'double', 'bigint')
           END AS kind
    FROM named
)
SELECT feed, field_name,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(kind) AS value_count
FROM kinds
GROUP BY feed, field_name
