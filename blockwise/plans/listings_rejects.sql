-- listings_rejects: DuckDB statement of the query's result over the raw tables.
SELECT id, scrape_id, price, reason FROM (
    SELECT id, scrape_id, price,
        CASE
          WHEN TRY_CAST(trunc(TRY_CAST(replace(price, '$', '') AS DOUBLE) / 10) AS INTEGER) IS NULL THEN 'bad_price'
          WHEN review_scores_rating IS NULL THEN 'no_rating'
        END AS reason
    FROM listings
) WHERE reason IS NOT NULL
