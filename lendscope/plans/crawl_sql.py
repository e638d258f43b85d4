"""DuckDB SQL reference queries for the crawl jobs, run against views named after the input tables."""

HTTP_OK_WITH_BODY = "coalesce(http_status = 200 AND body <> '', false)"

JSON_LISTING_OBSERVATIONS = """
SELECT page_id, site, fetched_at, pos, entry, entry ->> 'goodsNo' AS goods_no
FROM (
    SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS pos
    FROM (
        SELECT *, json_extract(try_cast(body AS JSON), '$.data.data[*]') AS entries
        FROM listing_pages WHERE layout = 'A' AND http_status = 200
    )
) WHERE goods_no IS NOT NULL
"""

LISTING_UPSERT = f"""
SELECT site, goods_no, try_cast(entry ->> 'goodsPrice' AS DECIMAL(18,2)) AS amount,
    try_cast(entry ->> 'baseRate' AS DECIMAL(9,4)) AS rate,
    try_cast(regexp_extract(entry ->> 'month', '^-?[0-9]+$') AS INT) AS months, entry ->> 'goodsTitle' AS title,
    min(fetched_at) OVER (PARTITION BY site, goods_no) AS first_seen, fetched_at AS last_seen
FROM ({JSON_LISTING_OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY site, goods_no ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
"""

SUBPAGE_FETCH_PLAN = """
WITH answered AS (SELECT * FROM detail_pages WHERE http_status = 200), parents AS (
    SELECT url AS parent_url,
        try_cast(regexp_extract(try_cast(body AS JSON) ->> '$.paginator.pages', '^[0-9]+$') AS INT) AS n
    FROM answered WHERE contains(url, '/tenders?nid=') AND ends_with(url, '&page=1')
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id DESC) = 1
), sheets AS (
    SELECT parent_url, sheet, parent_url[:-2] || sheet AS url
    FROM (SELECT parent_url, unnest(generate_series(1, n))::INT AS sheet FROM parents)
)
SELECT *, url IN (SELECT url FROM answered) AS fetched FROM sheets
"""

MISSING_LISTING_PAGES = """
WITH missing AS (
    SELECT crawl_id, unnest(generate_series(1, max(page_no))) AS page_no FROM listing_pages GROUP BY crawl_id
    EXCEPT SELECT crawl_id, page_no FROM listing_pages WHERE http_status = 200
)
SELECT crawl_id, min(page_no)::INT AS first_missing, max(page_no)::INT AS last_missing, count(*)::INT AS n_missing
FROM (SELECT *, page_no - row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS run FROM missing)
GROUP BY crawl_id, run
"""

RETRY_QUEUE = f"""
SELECT source, max(id) AS last_id, crawl_id, url, count(*) AS attempts, min(fetched_at) AS first_at,
    max(fetched_at) AS last_at, last(http_status ORDER BY id) AS last_status
FROM (
    SELECT 'listing' AS source, page_id AS id, crawl_id, url, fetched_at, http_status, body FROM listing_pages
    UNION ALL SELECT 'detail', fetch_id, NULL, url, fetched_at, http_status, body FROM detail_pages
)
GROUP BY source, crawl_id, url HAVING NOT bool_or({HTTP_OK_WITH_BODY})
"""
