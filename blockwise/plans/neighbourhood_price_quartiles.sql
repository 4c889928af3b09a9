-- neighbourhood_price_quartiles: DuckDB statement of the query's result over the raw tables.
WITH latest AS (
    SELECT neighbourhood_cleansed, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS price
    FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
),
ranked AS (
    SELECT neighbourhood_cleansed, price, row_number() OVER (PARTITION BY neighbourhood_cleansed ORDER BY price) AS place,
           count(*) OVER (PARTITION BY neighbourhood_cleansed) AS rentals
    FROM latest WHERE price IS NOT NULL
)
SELECT neighbourhood_cleansed, rentals, min(price) FILTER (WHERE place * 4 >= rentals) AS lower_quartile,
       min(price) FILTER (WHERE place * 2 >= rentals) AS median, min(price) FILTER (WHERE place * 4 >= rentals * 3) AS upper_quartile
FROM ranked GROUP BY neighbourhood_cleansed, rentals
