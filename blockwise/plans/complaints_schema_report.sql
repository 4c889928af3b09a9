-- complaints_schema_report: DuckDB statement of the query's result over the raw tables.
SELECT CAST(column_index AS INTEGER) AS position, column_name AS name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS type
FROM duckdb_columns() WHERE table_name = 'complaints'
