"""DuckDB reference queries for the streaming jobs' final results, over views named after the input tables."""

from lendscope.plans.crawl_sql import HTTP_OK_WITH_BODY, JSON_LISTING_OBSERVATIONS

FETCH_STATE = f"""
SELECT url, count(*) AS attempts, count(*) FILTER (NOT {HTTP_OK_WITH_BODY}) AS failures,
    min(fetch_id) FILTER ({HTTP_OK_WITH_BODY}) AS delivered_id,
    CASE WHEN delivered_id IS NULL THEN 'pending' WHEN delivered_id = min(fetch_id) THEN 'ok' ELSE 'recovered' END
        AS state
FROM detail_pages GROUP BY url
"""

LISTING_DETAIL_PAIRS = f"""
WITH listed AS (SELECT *, site || '/bid/detail?goodsNo=' || goods_no AS url FROM ({JSON_LISTING_OBSERVATIONS}))
SELECT page_id, pos, listed.url, fetch_id, try_cast(body AS JSON) ->> '$.data.userRiskInfoVO.borrowUse' AS purpose
FROM listed LEFT JOIN (SELECT * FROM detail_pages WHERE http_status = 200) AS fetched ON fetched.url = listed.url
    AND epoch_us(fetched.fetched_at) - epoch_us(listed.fetched_at) BETWEEN 0 AND 3600000000
"""
