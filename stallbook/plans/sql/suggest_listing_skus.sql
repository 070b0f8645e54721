WITH titles AS (
    SELECT tenant, listing_id, {product_sku(sku)} AS code,
        list_distinct(regexp_extract_all(lower(title), '[^\pZ\t-\r\x85]+')) AS words
    FROM upsert_listings
)
SELECT tenant, lacking.listing_id, known.listing_id AS match_listing_id, known.code AS suggested_sku,
    len(list_intersect(lacking.words, known.words))
    / len(list_distinct(lacking.words || known.words)) AS similarity
FROM titles AS lacking
JOIN titles AS known USING (tenant)
WHERE lacking.code IS NULL AND known.code IS NOT NULL AND len(lacking.words) > 0 AND similarity >= 0.6
