"""DuckDB SQL equivalents of the index jobs. The queries read views named after the input tables."""

BUCKET = """CASE WHEN months <= 1 THEN '1m' WHEN months <= 3 THEN '3m' WHEN months <= 6 THEN '6m'
    WHEN months <= 12 THEN '12m' WHEN months > 12 THEN 'over_12m' END"""

WEIGHTED_RATE = (
    "sum(rate::DECIMAL(20,4) * amount)::DOUBLE / nullif(sum(amount), 0)::DOUBLE"
)

_INDEX_CTE = f"""
WITH bucketed AS (
    SELECT {BUCKET} AS bucket, * FROM loans WHERE months IS NOT NULL
    UNION ALL SELECT 'all', * FROM loans
), counted AS (
    SELECT * FROM bucketed WHERE loan_date IS NOT NULL AND rate IS NOT NULL AND amount IS NOT NULL
), daily AS (
    SELECT bucket, loan_date, {WEIGHTED_RATE} AS rate, sum(amount)::DECIMAL(28,2) AS volume, count(*) AS n_loans
    FROM counted GROUP BY bucket, loan_date
)"""

_INDEX_WITH_BENCHMARK_CTE = f"""{_INDEX_CTE}, quoted AS (
    SELECT bucket, loan_date, rate, m6, y1, CASE WHEN count(rate) OVER week = 7 THEN avg(rate) OVER week END AS ma_7
    FROM daily JOIN interbank_rates ON loan_date = rate_date
    WINDOW week AS (PARTITION BY bucket ORDER BY loan_date ROWS 6 PRECEDING)
)"""

DAILY_INDEX = f"{_INDEX_CTE} SELECT * FROM daily"

RATE_INDEX_BY_MATURITY = f"""{_INDEX_CTE}
SELECT bucket, loan_date, (row_number() OVER (PARTITION BY bucket ORDER BY loan_date) - 1)::INT AS row_no,
    rate, volume, n_loans
FROM daily
"""

RATE_INDEX_REPORT = f"""{_INDEX_CTE}
SELECT bucket, loan_date, rate,
    CASE WHEN count(rate) OVER w7 = 7 THEN avg(rate) OVER w7 END AS ma_7,
    CASE WHEN count(rate) OVER w14 = 14 THEN avg(rate) OVER w14 END AS ma_14,
    CASE WHEN count(rate) OVER w21 = 21 THEN avg(rate) OVER w21 END AS ma_21
FROM daily
WINDOW w7 AS (PARTITION BY bucket ORDER BY loan_date ROWS 6 PRECEDING),
    w14 AS (PARTITION BY bucket ORDER BY loan_date ROWS 13 PRECEDING),
    w21 AS (PARTITION BY bucket ORDER BY loan_date ROWS 20 PRECEDING)
"""

RATE_INDEX_FOR_PERIOD = f"{DAILY_INDEX} WHERE loan_date > DATE '2017-03-31' AND loan_date <= DATE '2018-03-31'"

TERM_STRUCTURE = f"""{_INDEX_CTE}
SELECT loan_date,
    max(rate) FILTER (bucket = '1m') AS rate_1m,
    max(rate) FILTER (bucket = '3m') AS rate_3m,
    max(rate) FILTER (bucket = '6m') AS rate_6m,
    max(rate) FILTER (bucket = '12m') AS rate_12m,
    max(rate) FILTER (bucket = 'over_12m') AS rate_over_12m,
    max(rate) FILTER (bucket = 'all') AS rate_all
FROM daily GROUP BY loan_date
"""

INTERBANK_OVERLAY = f"{_INDEX_WITH_BENCHMARK_CTE} SELECT bucket, loan_date, rate, ma_7, m6 AS interbank_6m FROM quoted"

_LAGGED_PAIRS_CTE = f"""{_INDEX_WITH_BENCHMARK_CTE}, pairs AS (
    SELECT bucket, loan_date, k::INT AS lag, if(bucket IN ('12m', 'over_12m'), 'y1', 'm6') AS tenor,
        if(tenor = 'y1', y1, m6) AS x, lag(ma_7, k) OVER (PARTITION BY bucket, k ORDER BY loan_date) AS y
    FROM (SELECT *, unnest(range(10)) AS k FROM quoted)
)"""

_CORRELATIONS_SELECT = "SELECT bucket, lag, tenor, count(x + y) AS n_pairs, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation"

INTERBANK_LEAD_LAG = (
    f"{_LAGGED_PAIRS_CTE} {_CORRELATIONS_SELECT} FROM pairs GROUP BY ALL"
)

INTERBANK_LEAD_LAG_ON_SHARED_DAYS = f"""{_LAGGED_PAIRS_CTE}, shared AS (
    SELECT loan_date, lag, true AS is_shared FROM pairs GROUP BY loan_date, lag
    HAVING count(x + y) = (SELECT count(DISTINCT bucket) FROM pairs)
)
{_CORRELATIONS_SELECT}
FROM (SELECT * REPLACE (if(is_shared, x, NULL) AS x) FROM pairs LEFT JOIN shared USING (loan_date, lag)) GROUP BY ALL
"""

RATE_INDEX_LATE_REFRESH = f"""{_INDEX_CTE}, published AS (
    SELECT bucket, loan_date, {WEIGHTED_RATE} AS old_rate, count(*) AS n_before
    FROM counted WHERE scraped_at < TIMESTAMPTZ '2018-01-01 00:00:00+00' GROUP BY bucket, loan_date
)
SELECT bucket, loan_date, old_rate, rate, n_loans,
    CASE WHEN n_before IS NULL THEN 'new' WHEN n_loans > n_before THEN 'revised' ELSE 'kept' END AS change
FROM daily LEFT JOIN published USING (bucket, loan_date)
"""

PLATFORM_RATE_PREMIUM = f"""
WITH priced AS (
    SELECT *, sum(rate::DOUBLE * amount) OVER market / sum(amount) OVER market AS benchmark
    FROM loans WHERE loan_date IS NOT NULL AND rate IS NOT NULL AND months IS NOT NULL AND amount > 0
    WINDOW market AS (PARTITION BY {BUCKET}, loan_date)
), monthly AS (
    SELECT platform, date_trunc('month', loan_date)::DATE AS month, sum(amount)::DECIMAL(28,2) AS volume,
        {WEIGHTED_RATE} AS rate, sum(benchmark * amount) / sum(amount) AS market_rate
    FROM priced GROUP BY 1, 2
)
SELECT *, rate / nullif(market_rate, 0) AS premium FROM monthly
"""

INVESTOR_WEIGHTED_RATE_INDEX = f"""
WITH bids AS (
    SELECT make_timestamp(epoch_us(addtime))::DATE AS tender_date, account AS amount, rate, months
    FROM (SELECT DISTINCT * FROM tenders) JOIN (SELECT DISTINCT loan_id, rate, months FROM loans) USING (loan_id)
    WHERE addtime IS NOT NULL AND account IS NOT NULL AND rate IS NOT NULL
)
SELECT bucket, tender_date, {WEIGHTED_RATE} AS rate, sum(amount)::DECIMAL(28,2) AS volume, count(*) AS n_tenders
FROM (SELECT {BUCKET} AS bucket, * FROM bids WHERE months IS NOT NULL UNION ALL SELECT 'all', * FROM bids)
GROUP BY bucket, tender_date
"""

MONTHLY_RATE_QUANTILES = f"""{_INDEX_CTE}, sorted AS (
    SELECT bucket, date_trunc('month', loan_date)::DATE AS month, count(*) AS n_loans, list(rate ORDER BY rate) AS rates
    FROM bucketed WHERE loan_date IS NOT NULL AND rate IS NOT NULL GROUP BY 1, 2
)
SELECT bucket, month, n_loans, rates[ceil(n_loans * 0.1)::BIGINT] AS p10,
    rates[ceil(n_loans * 0.5)::BIGINT] AS p50, rates[ceil(n_loans * 0.9)::BIGINT] AS p90
FROM sorted
"""
