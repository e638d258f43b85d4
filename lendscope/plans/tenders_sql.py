"""DuckDB reference queries for the order book jobs, run against views named after the input tables."""

_DEDUPED_TENDERS_CTE = """
WITH bids AS (
    SELECT *, make_timestamp(epoch_us(addtime))::DATE AS day,
        row_number() OVER (PARTITION BY loan_id ORDER BY tender_id) - 1 AS pos,
        count(*) OVER (PARTITION BY loan_id) AS n
    FROM (SELECT DISTINCT * FROM tenders)
), offers AS (SELECT DISTINCT * FROM loans)"""

TENDER_TOTALS = f"""{_DEDUPED_TENDERS_CTE}
SELECT loan_id, count(*) AS n_tenders, coalesce(sum(account), 0)::DECIMAL(28,2) AS funded,
    max(tender_id) AS last_tender_id, max(day) FILTER (pos = n - 1) AS tender_date
FROM bids GROUP BY loan_id
"""

LOAN_FUNDED_TOTALS = f"""{_DEDUPED_TENDERS_CTE}
SELECT loan_id, count(tender_id) AS n_tenders, (open_amount + coalesce(sum(account), 0))::DECIMAL(28,2) AS total,
    max(day) FILTER (pos = n - 1) AS tender_date
FROM offers LEFT JOIN bids USING (loan_id) GROUP BY loan_id, open_amount
"""

TENDER_PAIR_SUM = f"""{_DEDUPED_TENDERS_CTE}
SELECT DISTINCT loan_id, loan_id IN (
    SELECT a.loan_id FROM bids a JOIN bids b
        ON a.loan_id = b.loan_id AND b.account = 10000 - a.account::DECIMAL(20,2) AND a.tender_id <> b.tender_id
) AS has_pair
FROM bids
"""

PURGE_CANCELLED_LOAN_TENDERS = f"""{_DEDUPED_TENDERS_CTE}
SELECT tender_id, investor_id, loan_id, row_number() OVER (PARTITION BY investor_id ORDER BY tender_id) - 1 AS pos
FROM bids WHERE investor_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE amount = 0)
"""

FIRST_SHARED_LOAN = """
WITH web AS (SELECT * FROM tenders WHERE channel = 'web' AND investor_id IS NOT NULL), shared AS (
    SELECT investor_id, tender_id, loan_id
    FROM web SEMI JOIN (SELECT * FROM tenders WHERE channel = 'app') USING (investor_id, loan_id)
    QUALIFY row_number() OVER (PARTITION BY investor_id ORDER BY tender_id) = 1
)
SELECT * FROM (SELECT DISTINCT investor_id FROM web) LEFT JOIN shared USING (investor_id)
"""

TENDER_AMOUNT_POSITIONS = f"""{_DEDUPED_TENDERS_CTE}
SELECT loan_id, probe, coalesce(min(pos) FILTER (account = probe), -1) AS first_pos,
    coalesce(max(pos) FILTER (account = probe), -1) AS last_pos, count(*) AS n_tenders
FROM (SELECT *, unnest([100, 1000, 10000])::DECIMAL(18,2) AS probe FROM bids) GROUP BY loan_id, probe
"""

INVESTOR_HOLDING_PERIODS = f"""{_DEDUPED_TENDERS_CTE}, spans AS (
    SELECT investor_id, tender_id, day AS first_day, day + 30 * months AS last_day
    FROM bids JOIN offers USING (loan_id)
    WHERE investor_id IS NOT NULL AND day IS NOT NULL AND account > 0 AND months >= 0
), marked AS (
    SELECT *, coalesce(first_day > max(last_day) OVER (
        PARTITION BY investor_id ORDER BY first_day, tender_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM spans
)
SELECT investor_id, min(first_day) AS start_date, max(last_day) AS end_date, count(*) AS n_tenders
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY investor_id ORDER BY first_day, tender_id) AS spell FROM marked)
GROUP BY investor_id, spell
"""

FIRST_TENDER_PER_INVESTOR = f"""{_DEDUPED_TENDERS_CTE}
SELECT tender_id, loan_id, investor_id, addtime, account FROM bids
QUALIFY investor_id IS NULL OR row_number() OVER (PARTITION BY loan_id, investor_id ORDER BY tender_id) = 1
"""

SMALLEST_COMMON_AMOUNT = """
WITH common AS (
    SELECT loan_id, account FROM tenders WHERE channel = 'web'
    INTERSECT SELECT loan_id, account FROM tenders WHERE channel = 'app'
    INTERSECT SELECT loan_id, account FROM tenders WHERE channel = 'auto'
)
SELECT loan_id, min(account) AS account
FROM (SELECT DISTINCT loan_id FROM tenders) LEFT JOIN common USING (loan_id) GROUP BY loan_id
"""

NTH_LATEST_TENDER = f"{_DEDUPED_TENDERS_CTE} SELECT loan_id, tender_id, investor_id, addtime, account FROM bids WHERE pos = n - 3"

WITHDRAWN_TENDERS_FIRST = f"""{_DEDUPED_TENDERS_CTE}
SELECT tender_id, loan_id, coalesce(account = 0, false) AS withdrawn, pos,
    row_number() OVER (PARTITION BY loan_id ORDER BY withdrawn DESC, tender_id) - 1 AS new_pos
FROM bids
"""

TENDERS_RESEQUENCED = f"""{_DEDUPED_TENDERS_CTE}
SELECT tender_id, loan_id, pos, n - 1 - pos AS reversed_pos, (pos + 2) % n AS right_pos,
    (pos + 2 * n - 2) % n AS left_pos
FROM bids
"""

MERGE_TENDER_FEEDS = f"""{_DEDUPED_TENDERS_CTE}, feeds AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id, channel ORDER BY account, tender_id) AS turn
    FROM bids WHERE account IS NOT NULL AND channel IN ('web', 'app')
)
SELECT tender_id, loan_id, channel, account,
    row_number() OVER (PARTITION BY loan_id ORDER BY account, channel DESC, tender_id) - 1 AS merged_pos,
    row_number() OVER (PARTITION BY loan_id ORDER BY turn, channel DESC) - 1 AS alternating_pos
FROM feeds
"""

LOANS_SORTED_BY_RATE = f"""{_DEDUPED_TENDERS_CTE}
SELECT loan_id, platform, rate, row_number() OVER (ORDER BY rate NULLS LAST, loan_id) - 1 AS pos,
    row_number() OVER (PARTITION BY platform ORDER BY rate NULLS LAST, loan_id) - 1 AS platform_pos
FROM offers
"""

LOAN_LIST_PAGE = f"""{_DEDUPED_TENDERS_CTE}
SELECT platform, row_number() OVER (PARTITION BY platform ORDER BY loan_date DESC NULLS LAST, loan_id DESC) - 1 AS pos,
    loan_id, loan_date, amount, rate
FROM offers QUALIFY pos BETWEEN 28 AND 34
"""

# Exact distinct counts, which `approx_distinct_investors` estimates.
EXACT_DISTINCT_INVESTORS = f"""{_DEDUPED_TENDERS_CTE}
SELECT platform, period, count(DISTINCT investor_id) AS investors
FROM (
    SELECT platform, investor_id, unnest([strftime(day, '%Y-%m'), 'all']) AS period
    FROM bids JOIN offers USING (loan_id) WHERE investor_id IS NOT NULL AND day IS NOT NULL
) GROUP BY platform, period
"""
