WITH answers AS (
    SELECT tenant, run_id, last(doc ORDER BY fetch_seq) FILTER (reason IS NULL) AS doc
    FROM inspected_responses
    WHERE endpoint = 'ml_advertisers'
    GROUP BY ALL
), ids AS (
    SELECT tenant, run_id,
        {filled_whole(doc -> '$.advertisers[0].advertiser_id')} AS wrapped,
        {filled_whole(doc -> '$[0].advertiser_id')} AS listed,
        {filled_whole(doc -> '$.advertiser_id')} AS own
    FROM answers
)
SELECT tenant, run_id, coalesce(wrapped, listed, own) AS advertiser_id, CASE
    WHEN wrapped IS NOT NULL THEN 'wrapped'
    WHEN listed IS NOT NULL THEN 'list'
    WHEN own IS NOT NULL THEN 'object'
    ELSE 'none'
END AS shape
FROM ids
