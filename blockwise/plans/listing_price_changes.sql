-- listing_price_changes: DuckDB statement of the query's result over the raw tables.
WITH s AS (
    SELECT DISTINCT id, scrape_id,
           TRY_CAST(TRY_CAST(trunc(TRY_CAST(replace(price, '$', '') AS DOUBLE) / 10) AS INTEGER) * 10 AS INTEGER) AS price_range
    FROM listings
),
g AS (SELECT id, CAST(count(*) AS INTEGER) AS scrapes, min(scrape_id) AS first_scrape_id, max(scrape_id) AS last_scrape_id
      FROM s GROUP BY id HAVING count(*) >= 2)
SELECT g.id, g.scrapes, g.first_scrape_id, g.last_scrape_id, f.price_range AS first_price_range,
       l.price_range AS last_price_range, l.price_range - f.price_range AS price_range_change
FROM g JOIN s f ON f.id = g.id AND f.scrape_id = g.first_scrape_id
       JOIN s l ON l.id = g.id AND l.scrape_id = g.last_scrape_id
