-- Every raw order of the current pages, with its outcome.
WITH pages AS (
    SELECT *, IF(feed = 'ml_order_pages', 1, 2) AS channel_id,
        {elements(IF(feed = 'ml_order_pages', doc -> 'results', doc -> '$.response.order_list'))} AS raws
    FROM current_responses
    WHERE feed = 'ml_order_pages' OR (feed = 'shopee_order_pages' AND endpoint = 'order_detail')
), written AS (
    SELECT channel_id, fetch_seq, (place - 1)::INTEGER AS position, tenant, run_id, raw,
        {filled_text(IF(channel_id = 1, raw -> 'id', raw -> 'order_sn'))} AS order_id,
        {text(raw -> 'date_created')} AS iso_text,
        {filled_whole(raw -> 'create_time')} AS seconds
    FROM pages, unnest(raws) WITH ORDINALITY AS element (raw, place)
), split AS (
    SELECT *, regexp_extract(
        {strip(iso_text)},
        '^(\d{4}-\d\d-\d\d)(?:(T(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|\+?(-?\d\d:\d\d))?)?$',
        ['local_day', 'clock', 'shift']
    ) AS iso
    FROM written
), timed AS (
    SELECT *, IF(
        channel_id = 1,
        TRY_CAST(iso.local_day || iso.clock AS TIMESTAMP) - IF(iso.shift = '', '0:00', iso.shift)::INTERVAL,
        {epoch(seconds)}
    ) AS instant, IF(year(instant) BETWEEN 1 AND 9999, instant, NULL) AS created_at
    FROM split
)
SELECT *, CASE
    WHEN order_id IS NULL THEN 'no_id'
    WHEN created_at IS NULL THEN 'bad_time'
    WHEN row_number() OVER sighting = 1 THEN 'kept'
    ELSE 'repeat'
END AS outcome
FROM timed
WINDOW sighting AS (
    PARTITION BY tenant, run_id, channel_id, order_id, created_at IS NULL
    ORDER BY fetch_seq DESC, position DESC
)
