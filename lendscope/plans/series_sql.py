"""DuckDB SQL equivalents of the series jobs. The queries read views named after the input tables."""

_RATES_CTE = "WITH rates AS (SELECT DISTINCT series_id, rate_date, rate FROM rate_series WHERE rate > 0)"

_SMOOTHED_CTE = f"""{_RATES_CTE}, levels AS (
    SELECT series_id, rate_date, list_sum(list(rate) OVER week) / 7 AS level FROM rates
    WINDOW week AS (PARTITION BY series_id ORDER BY rate_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER week = 7
), smoothed AS (
    SELECT *, level - lag(level, 7) OVER days AS diff_7, ln(level / lag(level) OVER days) AS log_return FROM levels
    WINDOW days AS (PARTITION BY series_id ORDER BY rate_date)
)"""

_DEVIATIONS_CTE = f"""{_SMOOTHED_CTE}, forms AS (
    SELECT series_id, 'level' AS form, rate_date, level AS x FROM smoothed
    UNION ALL SELECT series_id, 'return', rate_date, log_return FROM smoothed WHERE log_return IS NOT NULL
), deviations AS (
    SELECT series_id, form, row_number() OVER (whole ORDER BY rate_date) AS t, count(*) OVER whole AS n,
        if(min(x) OVER whole = max(x) OVER whole, 0, x - avg(x) OVER whole) AS d
    FROM forms WINDOW whole AS (PARTITION BY series_id, form)
), products AS (
    SELECT series_id, form, (a.t - b.t)::INT AS lag, a.n, sum(a.d * b.d) AS product
    FROM deviations a JOIN deviations b USING (series_id, form) WHERE a.t - b.t BETWEEN 0 AND 100 GROUP BY ALL
)"""

SERIES_SMOOTHED_RETURNS = f"{_SMOOTHED_CTE} SELECT * FROM smoothed"

SERIES_ACF = f"""{_DEVIATIONS_CTE}
SELECT series_id, form, lag, n,
    product / nullif(first(product) OVER (PARTITION BY series_id, form ORDER BY lag), 0) AS acf
FROM products
"""

SERIES_KPSS_TEST = f"""{_DEVIATIONS_CTE}, variances AS (
    SELECT series_id, form, n, lags, sum(if(lag = 0, 1, 2 * (1 - lag / (lags + 1))) * product) / n AS v
    FROM (SELECT *, floor(4 * pow(n / 100, 0.25))::INT AS lags FROM products) WHERE n >= 20 AND lag <= lags
    GROUP BY series_id, form, n, lags
), running AS (SELECT series_id, form, sum(d) OVER (PARTITION BY series_id, form ORDER BY t) AS s FROM deviations)
SELECT series_id, form, n, lags, sum(s * s) / nullif(n * n * v, 0) AS statistic
FROM variances JOIN running USING (series_id, form) GROUP BY series_id, form, n, lags, v
"""

SERIES_SLIDING_MAX = f"""{_RATES_CTE}
SELECT series_id, rate_date, max(rate) OVER frame AS max_rate FROM rates
WINDOW frame AS (PARTITION BY series_id ORDER BY rate_date ROWS 20 PRECEDING) QUALIFY count(*) OVER frame = 21
"""

SERIES_BEST_TRADE = f"""{_RATES_CTE}
SELECT series_id, buy.rate_date AS buy_date, sell.rate_date AS sell_date, buy.rate AS buy_rate,
    sell.rate AS sell_rate, sell.rate - buy.rate AS gain
FROM rates buy JOIN rates sell USING (series_id) WHERE buy.rate_date < sell.rate_date
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY gain DESC, sell_date, buy_date) = 1
"""

SERIES_INTERBANK_LEAD_LAG = f"""{_RATES_CTE}, quoted AS (
    SELECT *, CASE WHEN count(*) OVER week = 7 THEN list_sum(list(rate) OVER week) / 7 END AS mean
    FROM rates JOIN interbank_rates USING (rate_date)
    WINDOW week AS (PARTITION BY series_id ORDER BY rate_date ROWS 6 PRECEDING)
), pairs AS (
    SELECT series_id, unnest(['m1', 'm3', 'm6', 'y1']) AS tenor, k::INT AS lag, unnest([m1, m3, m6, y1]) AS x, y
    FROM (
        SELECT *, lag(mean, k) OVER (PARTITION BY series_id, k ORDER BY rate_date) AS y
        FROM (SELECT *, unnest(range(10)) AS k FROM quoted)
    )
)
SELECT series_id, tenor, lag, count(x + y) AS n_pairs, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
FROM pairs GROUP BY ALL
"""
