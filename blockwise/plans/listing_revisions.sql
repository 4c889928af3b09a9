-- listing_revisions: DuckDB statement of the query's result over the raw tables.
WITH s AS (
    SELECT id, scrape_id, CAST(COLUMNS(* EXCLUDE (id, scrape_id, last_scraped)) AS VARCHAR)
    FROM (SELECT DISTINCT * FROM listings WHERE id IS NOT NULL AND scrape_id IS NOT NULL)
),
v AS (FROM s UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (id, scrape_id))))),
w AS (
    SELECT *, lag(scrape_id) OVER p AS previous_scrape_id, lag(new_value) OVER p AS old_value
    FROM v WINDOW p AS (PARTITION BY id, column_name ORDER BY scrape_id)
)
SELECT id, previous_scrape_id, scrape_id, column_name, old_value, new_value
FROM w WHERE previous_scrape_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
