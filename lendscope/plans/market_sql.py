"""DuckDB SQL equivalents of the market jobs. The queries read views named after the input tables."""

from lendscope.functions.values import FAILURE_MARKERS
from lendscope.plans.rate_index_sql import BUCKET, WEIGHTED_RATE

_INDEX_ELIGIBLE = "loan_date IS NOT NULL AND rate IS NOT NULL AND amount IS NOT NULL"
_BOTH_BUCKETS = f"unnest(list_distinct([{BUCKET}, 'all'])) AS bucket"
_DEDUPED_LOANS_CTE = f"WITH once AS (SELECT *, {_BOTH_BUCKETS} FROM (SELECT DISTINCT * FROM loans WHERE {_INDEX_ELIGIBLE}))"

SCREENED_RATE_INDEX = f"""
WITH compared AS (
    SELECT *, quantile_disc(rate, 0.5) OVER (PARTITION BY {BUCKET}, date_trunc('month', loan_date)) AS median
    FROM loans WHERE {_INDEX_ELIGIBLE}
), judged AS (SELECT *, {_BOTH_BUCKETS}, rate <= 3 * median AND 3 * rate >= median AS kept FROM compared)
SELECT bucket, loan_date,
    (sum(rate::DOUBLE * amount) FILTER (kept)) / nullif(sum(amount) FILTER (kept), 0) AS rate,
    {WEIGHTED_RATE} AS raw_rate, count(*) FILTER (kept) AS n_loans, count(*) FILTER (NOT kept) AS n_excluded
FROM judged GROUP BY bucket, loan_date
"""

OUTSTANDING_LOAN_BOOK = f"""{_DEDUPED_LOANS_CTE}, terms AS (
    SELECT *, loan_date + 30 * greatest(months, 1) AS repaid FROM once WHERE months >= 0
), days AS (SELECT DISTINCT bucket, unnest([loan_date, repaid]) AS book_date FROM terms)
SELECT days.bucket, book_date, coalesce(sum(amount), 0)::DECIMAL(28,2) AS balance, {WEIGHTED_RATE} AS rate,
    count(loan_id) AS n_loans
FROM days LEFT JOIN terms ON terms.bucket = days.bucket AND loan_date <= book_date AND book_date < repaid
GROUP BY days.bucket, book_date
"""

PLATFORM_CONCENTRATION = f"""
WITH volumes AS (
    SELECT bucket, date_trunc('month', loan_date)::DATE AS month, platform, sum(amount)::DOUBLE AS volume
    FROM (SELECT *, {_BOTH_BUCKETS} FROM loans) WHERE {_INDEX_ELIGIBLE} AND amount > 0 GROUP BY ALL
)
SELECT bucket, month, count(*) AS n_platforms, first(platform ORDER BY share DESC, platform) AS largest_platform,
    max(share) AS largest_share, sum(share * share) AS herfindahl
FROM (SELECT *, volume / sum(volume) OVER (PARTITION BY bucket, month) AS share FROM volumes) GROUP BY bucket, month
"""

RATE_BY_PURPOSE = rf"""{_DEDUPED_LOANS_CTE}, stated AS (
    SELECT * REPLACE (regexp_replace(purpose, '[\pZ\t-\r\x85]', '', 'g') AS purpose) FROM once
    WHERE regexp_replace(purpose, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') NOT IN {("", *FAILURE_MARKERS)}
)
SELECT purpose, bucket, {WEIGHTED_RATE} AS rate, sum(amount)::DECIMAL(28,2) AS volume, count(*) AS n_loans
FROM stated GROUP BY purpose, bucket
"""
