-- listings_latest: DuckDB statement of the query's result over the raw tables.
SELECT DISTINCT l.* FROM listings l
JOIN (SELECT id, max(scrape_id) AS m FROM listings GROUP BY id) b ON l.id = b.id AND l.scrape_id = b.m
