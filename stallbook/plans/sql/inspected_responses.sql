-- Every response once, with the reason why it is unusable, if any.
WITH landed AS (
    SELECT 'ml_order_pages' AS feed, * FROM ml_order_pages
    UNION BY NAME SELECT 'ml_shipments' AS feed, * FROM ml_shipments
    UNION BY NAME SELECT 'shopee_order_pages' AS feed, * FROM shopee_order_pages
    UNION BY NAME SELECT 'shopee_escrows' AS feed, * FROM shopee_escrows
    UNION BY NAME SELECT 'ad_responses' AS feed, * FROM ad_responses
    UNION BY NAME SELECT 'billing_responses' AS feed, * FROM billing_responses
), parsed AS (
    SELECT *, CAST(CASE WHEN json_valid(body) THEN body ELSE 'null' END AS JSON) AS doc FROM landed
), inspected AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'bad_json'
        WHEN json_type(doc, '$.error') = 'VARCHAR' AND (doc ->> 'error') <> '' THEN 'api_error'
    END AS reason
    FROM parsed
)
SELECT *,
    max(fetch_seq) FILTER (reason IS NULL) OVER request AS current_seq,
    count(*) OVER request AS attempts
FROM inspected
WINDOW request AS (
    PARTITION BY feed, tenant, run_id, endpoint, page_no, shipment_id, order_sn,
        campaign_id, date_from, date_to, bill_group, period_key
)
