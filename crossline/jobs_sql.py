"""Reference SQL for the named jobs, in DuckDB's dialect.

Each constant states, independently of the Spark code, what one job returns
over the raw tables registered as views under their own names.  Tests run the
Spark job and the SQL over the same tables and compare the rows.  The SQL is
assembled from shared common table expressions that spell out each rule once:
current bars, parsed snapshots, the cleaned universe, calendar alignment,
means and crosses.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2025, 10, 25)

# Unicode White_Space characters, as in crossline.functions.text.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _d(day: dt.date) -> str:
    return f"DATE '{day.isoformat()}'"


def _cutoff(day: dt.date) -> str:
    nxt = day + dt.timedelta(days=1)
    return f"TIMESTAMPTZ '{nxt.isoformat()} 00:00:00+00'"


BAD_BAR = """(
    coalesce(isinf(open) OR isinf(high) OR isinf(low) OR isinf(close), false)
    OR (open IS NOT NULL AND NOT isnan(open) AND open <= 0)
    OR (high IS NOT NULL AND NOT isnan(high) AND high <= 0)
    OR (low IS NOT NULL AND NOT isnan(low) AND low <= 0)
    OR (close IS NOT NULL AND NOT isnan(close) AND close <= 0)
    OR (high IS NOT NULL AND low IS NOT NULL AND NOT isnan(high) AND NOT isnan(low) AND high < low)
    OR coalesce(volume < 0, false)
)"""

BAR_REASON = """CASE
    WHEN coalesce(isinf(open) OR isinf(high) OR isinf(low) OR isinf(close), false) THEN 'non_finite_price'
    WHEN (open IS NOT NULL AND NOT isnan(open) AND open <= 0)
      OR (high IS NOT NULL AND NOT isnan(high) AND high <= 0)
      OR (low IS NOT NULL AND NOT isnan(low) AND low <= 0)
      OR (close IS NOT NULL AND NOT isnan(close) AND close <= 0) THEN 'non_positive_price'
    WHEN high IS NOT NULL AND low IS NOT NULL AND NOT isnan(high) AND NOT isnan(low) AND high < low
      THEN 'high_below_low'
    WHEN coalesce(volume < 0, false) THEN 'negative_volume'
END"""


def current_bars_cte(loaded_before: dt.date | None = None) -> str:
    """Latest valid version per (ticker, trade_date); NaN prices become NULL."""
    visible = f"AND loaded_at < {_cutoff(loaded_before)}" if loaded_before else ""
    return f"""current_bars AS (
  SELECT ticker, trade_date,
         CASE WHEN NOT isnan(open) THEN open END AS open,
         CASE WHEN NOT isnan(high) THEN high END AS high,
         CASE WHEN NOT isnan(low) THEN low END AS low,
         CASE WHEN NOT isnan(close) THEN close END AS close,
         volume, exchange_code, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC) AS rn
        FROM daily_bars WHERE NOT {BAD_BAR} {visible})
  WHERE rn = 1
)"""


PARSED_INFO_CTE = """valid_info AS (
  SELECT ticker, fetched_at, payload FROM company_info
  WHERE json_valid(payload) AND CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT'
), parsed_info AS (
  SELECT DISTINCT ticker, fetched_at,
    CASE WHEN json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END AS short_name,
    CASE WHEN json_type(payload, '$.longName') = 'VARCHAR' THEN json_extract_string(payload, '$.longName') END AS long_name,
    CASE WHEN json_type(payload, '$.exchange') = 'VARCHAR' THEN json_extract_string(payload, '$.exchange') END AS exchange,
    CASE WHEN json_type(payload, '$.currency') = 'VARCHAR' THEN json_extract_string(payload, '$.currency') END AS currency,
    CASE WHEN json_type(payload, '$.sector') = 'VARCHAR' THEN json_extract_string(payload, '$.sector') END AS sector,
    CASE WHEN json_type(payload, '$.marketCap') IN ('UBIGINT', 'BIGINT')
           THEN TRY_CAST(json_extract_string(payload, '$.marketCap') AS BIGINT)
         WHEN json_type(payload, '$.marketCap') = 'DOUBLE'
              AND CAST(json_extract(payload, '$.marketCap') AS DOUBLE) = floor(CAST(json_extract(payload, '$.marketCap') AS DOUBLE))
           THEN TRY_CAST(CAST(json_extract(payload, '$.marketCap') AS DOUBLE) AS BIGINT) END AS market_cap,
    CASE WHEN json_type(payload, '$.currentPrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(json_extract(payload, '$.currentPrice') AS DOUBLE) END AS current_price
  FROM valid_info
)"""


def snapshot_cte(as_of: dt.date, name: str = "snap") -> str:
    return f"""{name} AS (
  SELECT ticker, fetched_at, short_name, market_cap, current_price FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rn
    FROM parsed_info WHERE fetched_at < {_cutoff(as_of)}) WHERE rn = 1
)"""


UNIVERSE_CTE = f"""members AS (
  SELECT DISTINCT index_code, regexp_replace(ticker, '^{_WS}+|{_WS}+$', '', 'g') AS ticker
  FROM index_members
), universe AS (
  SELECT DISTINCT ticker FROM members WHERE ticker IS NOT NULL AND ticker <> ''
)"""


def screened_cte(min_market_cap: int = 1000, name: str = "screened", snap: str = "snap") -> str:
    return f"""{name} AS (
  SELECT DISTINCT u.ticker FROM universe u JOIN {snap} s ON s.ticker = u.ticker
  WHERE coalesce(s.market_cap, 0) >= {min_market_cap}
)"""


def aligned_ctes(source: str, prefix: str, fast: int = 7, slow: int = 21) -> str:
    """Alignment, means, spread signs and both gap policies over ``source``.

    ``source`` has ticker, trade_date, close, exchange_code.
    """
    p = prefix
    return f"""{p}_cal AS (SELECT DISTINCT exchange_code, trade_date FROM {source}),
{p}_home AS (SELECT ticker, arg_max(exchange_code, trade_date) AS exchange_code FROM {source} GROUP BY ticker),
{p}_aligned AS (
  SELECT h.ticker, h.exchange_code, c.trade_date, CAST(b.close AS DECIMAL(18,6)) AS close
  FROM {p}_home h JOIN {p}_cal c ON c.exchange_code = h.exchange_code
  LEFT JOIN {source} b ON b.ticker = h.ticker AND b.trade_date = c.trade_date
),
{p}_sums AS (
  SELECT *,
    CASE WHEN count(close) OVER wf = {fast} THEN sum(close) OVER wf END AS sf,
    CASE WHEN count(close) OVER ws = {slow} THEN sum(close) OVER ws END AS ss
  FROM {p}_aligned
  WINDOW wf AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW),
         ws AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW)
),
{p}_ma AS (
  SELECT ticker, exchange_code, trade_date, close,
         CAST(sf AS DOUBLE) / {fast} AS ma_fast, CAST(ss AS DOUBLE) / {slow} AS ma_slow,
         CAST(sign(sf * {slow} - ss * {fast}) AS INTEGER) AS spread_sign
  FROM {p}_sums
),
{p}_prev AS (
  SELECT *,
    lag(spread_sign) OVER w AS prev_strict,
    last_value(spread_sign IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_bridge
  FROM {p}_ma WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)"""


def cross_condition(factor: str, gaps: str) -> str:
    prev = "prev_bridge" if gaps == "bridge" else "prev_strict"
    if factor == "golden":
        return f"spread_sign = 1 AND {prev} IN (0, -1)"
    return f"spread_sign = -1 AND {prev} IN (0, 1)"


def window_bars_cte(as_of: dt.date, window_days: int, name: str, only_screened: bool = True) -> str:
    lo = as_of - dt.timedelta(days=window_days)
    semi = "AND ticker IN (SELECT ticker FROM screened)" if only_screened else ""
    return f"""{name} AS (
  SELECT ticker, trade_date, close, exchange_code FROM current_bars
  WHERE trade_date >= {_d(lo)} AND trade_date < {_d(as_of)} {semi}
)"""


def scan_sql(factor: str, warmup_days: int, gaps: str, as_of: dt.date = AS_OF,
             lookback_days: int = 10, min_market_cap: int = 1000, fast: int = 7,
             slow: int = 21) -> str:
    """Recent crosses of one factor with the run date's company details."""
    lo = as_of - dt.timedelta(days=lookback_days)
    return f"""WITH {current_bars_cte()},
{PARSED_INFO_CTE},
{snapshot_cte(as_of)},
{UNIVERSE_CTE},
{screened_cte(min_market_cap)},
{window_bars_cte(as_of, lookback_days + warmup_days, "wbars")},
{aligned_ctes("wbars", "w", fast, slow)}
SELECT p.ticker, s.short_name AS company_name,
       CASE WHEN s.market_cap <> 0 THEN CAST(s.market_cap AS DOUBLE) / 10000000 END AS market_cap_crores,
       s.current_price AS share_price, p.trade_date AS cross_date
FROM w_prev p JOIN snap s ON s.ticker = p.ticker
WHERE {cross_condition(factor, gaps)} AND p.trade_date > {_d(lo)} AND p.trade_date < {_d(as_of)}"""


GOLDEN_CROSS_SCAN_SQL = scan_sql("golden", 40, "bridge")
DROP_CROSS_SCAN_SQL = scan_sql("drop", 21, "strict")
GOLDEN_CROSS_LOOKBACK_365_SQL = scan_sql("golden", 40, "bridge", lookback_days=365)
GOLDEN_CROSS_STRICT_GAPS_SQL = scan_sql("golden", 40, "strict", lookback_days=365)
DROP_CROSS_WARMUP_40_SQL = scan_sql("drop", 40, "strict")


# ---------------------------------------------------------------------------
# Building blocks for the remaining jobs.

STANDARD_SCAN_CTES = f"""{current_bars_cte()},
{PARSED_INFO_CTE},
{snapshot_cte(AS_OF)},
{UNIVERSE_CTE},
{screened_cte()}"""

HISTORY_CTES = f"""{current_bars_cte()},
hist_src AS (SELECT ticker, trade_date, close, exchange_code FROM current_bars),
{aligned_ctes("hist_src", "h")},
history AS (
  SELECT 'golden' AS factor, ticker, trade_date AS cross_date FROM h_prev WHERE {cross_condition("golden", "bridge")}
  UNION ALL
  SELECT 'drop', ticker, trade_date FROM h_prev WHERE {cross_condition("drop", "strict")}
)"""


def _golden_window(name: str = "w") -> str:
    return f"""{window_bars_cte(AS_OF, 50, "wbars")},
{aligned_ctes("wbars", name)}"""


BAR_INGEST_UPSERT_SQL = f"WITH {current_bars_cte()} SELECT * FROM current_bars"

BAR_QUARANTINE_SQL = f"""SELECT DISTINCT ticker, trade_date, loaded_at, reason
FROM (SELECT ticker, trade_date, loaded_at, {BAR_REASON} AS reason FROM daily_bars)
WHERE reason IS NOT NULL"""

COMPANY_INFO_INGEST_SQL = f"WITH {PARSED_INFO_CTE} SELECT * FROM parsed_info"

COMPANY_INFO_QUARANTINE_SQL = """SELECT DISTINCT ticker, fetched_at,
  CASE WHEN NOT json_valid(payload) THEN 'invalid_json' ELSE 'not_an_object' END AS reason,
  CAST(length(payload) AS INTEGER) AS payload_length
FROM company_info
WHERE NOT json_valid(payload) OR CASE WHEN json_valid(payload) THEN json_type(payload) END <> 'OBJECT'"""

UNIVERSE_INGEST_SQL = f"""WITH {UNIVERSE_CTE}
SELECT DISTINCT index_code, ticker FROM members WHERE ticker IS NOT NULL AND ticker <> ''"""

UNIVERSE_TICKERS_SQL = f"WITH {UNIVERSE_CTE} SELECT ticker FROM universe"

COMPANY_INFO_AS_OF_SQL = f"WITH {PARSED_INFO_CTE}, {snapshot_cte(AS_OF)} SELECT * FROM snap"

SUBSCRIBER_RECIPIENTS_SQL = "SELECT subscriber_id, email FROM subscribers WHERE email IS NOT NULL"

SCREEN_UNIVERSE_SQL = f"WITH {STANDARD_SCAN_CTES} SELECT ticker FROM screened"

MARKET_CAP_FILTER_SQL = f"""WITH {PARSED_INFO_CTE}, {snapshot_cte(AS_OF)}
SELECT ticker, market_cap FROM snap WHERE coalesce(market_cap, 0) >= 1000"""

MARKET_CAP_CRORES_SQL = f"""WITH {PARSED_INFO_CTE}, {snapshot_cte(AS_OF)}
SELECT ticker, market_cap,
       CASE WHEN market_cap <> 0 THEN CAST(market_cap AS DOUBLE) / 10000000 END AS market_cap_crores
FROM snap"""

INDEX_SCREEN_SQL = f"""WITH {PARSED_INFO_CTE}, {snapshot_cte(AS_OF)}, {UNIVERSE_CTE}
SELECT m.index_code, m.ticker, s.market_cap
FROM (SELECT DISTINCT index_code, ticker FROM members WHERE ticker IS NOT NULL AND ticker <> '') m
JOIN snap s ON s.ticker = m.ticker WHERE coalesce(s.market_cap, 0) >= 1000"""

TICKER_QUARANTINE_SQL = f"""WITH {STANDARD_SCAN_CTES}
SELECT ticker, 'no_company_info' AS reason FROM universe WHERE ticker NOT IN (SELECT ticker FROM snap)
UNION ALL
SELECT ticker, 'no_prices' FROM screened WHERE ticker NOT IN (
  SELECT ticker FROM current_bars WHERE close IS NOT NULL
    AND trade_date >= {_d(AS_OF - dt.timedelta(days=50))} AND trade_date < {_d(AS_OF)})"""

SCAN_WINDOW_BARS_SQL = f"""WITH {current_bars_cte()},
{window_bars_cte(AS_OF, 50, "wbars", only_screened=False)}
SELECT * FROM wbars"""

SCREENED_BARS_SQL = f"""WITH {STANDARD_SCAN_CTES},
{window_bars_cte(AS_OF, 50, "wbars")}
SELECT * FROM wbars"""

CALENDAR_ALIGNED_BARS_SQL = f"""WITH {STANDARD_SCAN_CTES},
{_golden_window()}
SELECT ticker, exchange_code, trade_date, close FROM w_aligned"""

MOVING_AVERAGES_SQL = f"""WITH {STANDARD_SCAN_CTES},
{_golden_window()}
SELECT ticker, trade_date, close, ma_fast, ma_slow, spread_sign FROM w_ma"""

VALID_AVERAGE_BARS_SQL = f"""WITH {STANDARD_SCAN_CTES},
{_golden_window()}
SELECT ticker, trade_date, close, ma_fast, ma_slow, spread_sign FROM w_ma
WHERE ma_fast IS NOT NULL AND ma_slow IS NOT NULL"""

GOLDEN_CROSS_ALL_SQL = f"""WITH {STANDARD_SCAN_CTES},
{_golden_window()}
SELECT ticker, trade_date AS cross_date FROM w_prev WHERE {cross_condition("golden", "bridge")}"""

DROP_CROSS_ALL_SQL = f"""WITH {STANDARD_SCAN_CTES},
{window_bars_cte(AS_OF, 31, "dbars")},
{aligned_ctes("dbars", "d")}
SELECT ticker, trade_date AS cross_date FROM d_prev WHERE {cross_condition("drop", "strict")}"""

_RECENT = f"> {_d(AS_OF - dt.timedelta(days=10))} AND trade_date < {_d(AS_OF)}"

RECENT_UNION_CTES = f"""{STANDARD_SCAN_CTES},
{_golden_window()},
{window_bars_cte(AS_OF, 31, "dbars")},
{aligned_ctes("dbars", "d")},
recent AS (
  SELECT 'golden' AS factor, ticker, trade_date AS cross_date FROM w_prev
  WHERE {cross_condition("golden", "bridge")} AND trade_date {_RECENT}
  UNION ALL
  SELECT 'drop', ticker, trade_date FROM d_prev
  WHERE {cross_condition("drop", "strict")} AND trade_date {_RECENT}
),
signals AS (
  SELECT r.factor, r.ticker, s.short_name AS company_name, s.market_cap,
         CASE WHEN s.market_cap <> 0 THEN CAST(s.market_cap AS DOUBLE) / 10000000 END AS market_cap_crores,
         s.current_price AS share_price, r.cross_date
  FROM recent r JOIN snap s ON s.ticker = r.ticker
)"""

RECENT_CROSSES_UNION_SQL = f"WITH {RECENT_UNION_CTES} SELECT factor, ticker, cross_date FROM recent"

SIGNALS_WITH_COMPANY_SQL = f"WITH {RECENT_UNION_CTES} SELECT * FROM signals"

TOP_MARKET_CAP_CROSSERS_SQL = f"""WITH {RECENT_UNION_CTES},
homes AS (SELECT ticker, arg_max(exchange_code, trade_date) AS exchange_code FROM current_bars GROUP BY ticker),
ranked AS (
  SELECT s.factor, h.exchange_code, s.ticker, s.cross_date, s.market_cap,
         row_number() OVER (PARTITION BY s.factor, h.exchange_code
                            ORDER BY s.market_cap DESC, s.ticker, s.cross_date) AS rank
  FROM signals s JOIN homes h ON h.ticker = s.ticker WHERE s.market_cap IS NOT NULL
)
SELECT factor, exchange_code, CAST(rank AS INTEGER) AS rank, ticker, cross_date, market_cap
FROM ranked WHERE rank <= 10"""

CROSS_HISTORY_SQL = f"WITH {HISTORY_CTES} SELECT * FROM history"

LATEST_REGIME_SQL = f"""WITH {current_bars_cte()},
hist_src AS (SELECT ticker, trade_date, close, exchange_code FROM current_bars WHERE trade_date < {_d(AS_OF)}),
{aligned_ctes("hist_src", "h")},
last_sign AS (
  SELECT ticker, max(trade_date) AS last_bar_date, arg_max(spread_sign, trade_date) AS sign
  FROM h_prev WHERE spread_sign IS NOT NULL GROUP BY ticker
),
crosses AS (
  SELECT ticker,
    max(CASE WHEN {cross_condition("golden", "bridge")} THEN trade_date END) AS last_golden_date,
    max(CASE WHEN {cross_condition("drop", "strict")} THEN trade_date END) AS last_drop_date
  FROM h_prev GROUP BY ticker
)
SELECT h.ticker, l.last_bar_date,
  CASE l.sign WHEN 1 THEN 'above' WHEN -1 THEN 'below' WHEN 0 THEN 'equal' END AS state,
  c.last_golden_date, c.last_drop_date
FROM h_home h LEFT JOIN last_sign l ON l.ticker = h.ticker LEFT JOIN crosses c ON c.ticker = h.ticker"""

MARKET_BREADTH_DAILY_SQL = f"""WITH {HISTORY_CTES}
SELECT exchange_code, trade_date, count(*) AS valid_tickers,
       count(*) FILTER (WHERE spread_sign = 1) AS above_tickers,
       CAST(count(*) FILTER (WHERE spread_sign = 1) AS DOUBLE) / count(*) AS above_share
FROM h_ma WHERE spread_sign IS NOT NULL GROUP BY exchange_code, trade_date"""

EXCHANGE_CROSS_SUMMARY_SQL = f"""WITH {HISTORY_CTES}
SELECT h.exchange_code, CAST(date_trunc('month', c.cross_date) AS DATE) AS month,
       count(*) FILTER (WHERE c.factor = 'golden') AS golden_crosses,
       count(*) FILTER (WHERE c.factor = 'drop') AS drop_crosses,
       count(DISTINCT c.ticker) AS crossing_tickers
FROM history c JOIN h_home h ON h.ticker = c.ticker GROUP BY 1, 2"""

CROSS_FORWARD_RETURNS_SQL = f"""WITH {HISTORY_CTES},
ahead AS (
  SELECT ticker, trade_date, close,
         lead(close, 5) OVER w AS c5, lead(close, 21) OVER w AS c21
  FROM h_aligned WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT c.factor, c.ticker, c.cross_date, a.close AS close_at_cross,
       CAST(a.c5 AS DOUBLE) / CAST(a.close AS DOUBLE) - 1 AS return_5,
       CAST(a.c21 AS DOUBLE) / CAST(a.close AS DOUBLE) - 1 AS return_21
FROM history c JOIN ahead a ON a.ticker = c.ticker AND a.trade_date = c.cross_date"""


SIGNAL_HIT_RATE_SQL = f"""WITH {HISTORY_CTES},
ahead AS (
  SELECT ticker, trade_date, close, lead(close, 21) OVER w AS c21
  FROM h_aligned WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
r AS (
  SELECT c.factor, c.ticker, c.cross_date, CAST(a.c21 AS DOUBLE) / CAST(a.close AS DOUBLE) - 1 AS ret
  FROM history c JOIN ahead a ON a.ticker = c.ticker AND a.trade_date = c.cross_date
)
SELECT h.exchange_code, r.factor, CAST(date_trunc('month', r.cross_date) AS DATE) AS month,
       count(*) AS crosses, count(r.ret) AS measured,
       count(*) FILTER (WHERE (r.factor = 'golden' AND r.ret > 0) OR (r.factor = 'drop' AND r.ret < 0)) AS hits,
       CASE WHEN count(r.ret) > 0 THEN CAST(count(*) FILTER (WHERE (r.factor = 'golden' AND r.ret > 0)
            OR (r.factor = 'drop' AND r.ret < 0)) AS DOUBLE) / count(r.ret) END AS hit_rate
FROM r JOIN h_home h ON h.ticker = r.ticker
GROUP BY h.exchange_code, r.factor, CAST(date_trunc('month', r.cross_date) AS DATE)"""


def _grid_sql(pairs=((5, 20), (7, 21), (10, 50), (20, 50), (50, 200))) -> str:
    ctes = [current_bars_cte(),
            "hist_src AS (SELECT ticker, trade_date, close, exchange_code FROM current_bars)"]
    selects = []
    for fast, slow in pairs:
        p = f"g{fast}_{slow}"
        ctes.append(aligned_ctes("hist_src", p, fast, slow))
        selects.append(f"""SELECT {fast} AS fast, {slow} AS slow, 'golden' AS factor, ticker, trade_date AS cross_date
  FROM {p}_prev WHERE {cross_condition("golden", "bridge")}
  UNION ALL SELECT {fast}, {slow}, 'drop', ticker, trade_date FROM {p}_prev WHERE {cross_condition("drop", "strict")}""")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


MA_PARAMETER_GRID_SQL = _grid_sql()

CROSSES_PER_DAY_SQL = f"""WITH {HISTORY_CTES}
SELECT cross_date, count(*) FILTER (WHERE factor = 'golden') AS golden_crosses,
       count(*) FILTER (WHERE factor = 'drop') AS drop_crosses
FROM history GROUP BY cross_date"""

WHIPSAW_TICKERS_SQL = f"""WITH {HISTORY_CTES},
pairs AS (SELECT ticker, cross_date, lag(cross_date) OVER (PARTITION BY ticker ORDER BY cross_date) AS prev FROM history)
SELECT ticker, count(*) AS whipsaws, max(cross_date) AS last_whipsaw_date
FROM pairs WHERE cross_date - prev <= 10 GROUP BY ticker"""

REGIME_SEGMENTS_SQL = f"""WITH {HISTORY_CTES},
numbered AS (SELECT ticker, trade_date, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn FROM h_aligned),
entries AS (
  SELECT g.ticker, g.cross_date AS entry_date,
         (SELECT min(d.cross_date) FROM history d WHERE d.factor = 'drop' AND d.ticker = g.ticker
            AND d.cross_date > g.cross_date) AS exit_date
  FROM history g WHERE g.factor = 'golden'
)
SELECT e.ticker, e.entry_date, e.exit_date, CAST(x.rn - n.rn AS INTEGER) AS sessions,
       n.close AS entry_close, x.close AS exit_close,
       CAST(x.close AS DOUBLE) / CAST(n.close AS DOUBLE) - 1 AS change
FROM entries e JOIN numbered n ON n.ticker = e.ticker AND n.trade_date = e.entry_date
LEFT JOIN numbered x ON x.ticker = e.ticker AND x.trade_date = e.exit_date"""

CROSS_SIGNAL_PERSISTENCE_SQL = f"""WITH {HISTORY_CTES},
numbered AS (
  SELECT ticker, trade_date, spread_sign,
         row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS rn,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM h_ma
)
SELECT c.factor, c.ticker, c.cross_date,
       CAST(coalesce(min(o.rn), x.n + 1) - x.rn AS INTEGER) AS sessions,
       min(o.trade_date) AS ended_on
FROM history c
JOIN numbered x ON x.ticker = c.ticker AND x.trade_date = c.cross_date
LEFT JOIN numbered o ON o.ticker = c.ticker AND o.trade_date > c.cross_date
  AND o.spread_sign IS DISTINCT FROM (CASE WHEN c.factor = 'golden' THEN 1 ELSE -1 END)
GROUP BY c.factor, c.ticker, c.cross_date, x.rn, x.n"""

BAR_GAP_REPORT_SQL = f"""WITH {current_bars_cte()},
span AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
                arg_max(exchange_code, trade_date) AS exchange_code FROM current_bars GROUP BY ticker),
expected AS (
  SELECT s.ticker, s.exchange_code, CAST(d.day AS DATE) AS trade_date
  FROM span s JOIN exchanges e ON e.exchange_code = s.exchange_code,
       LATERAL (SELECT unnest(generate_series(s.first_date, s.last_date, INTERVAL 1 DAY)) AS day) d
  WHERE isodow(CAST(d.day AS DATE)) <= 5
    AND NOT list_contains(e.holidays, CAST(d.day AS DATE))
)
SELECT x.ticker, x.trade_date, CASE WHEN b.ticker IS NULL THEN 'absent' ELSE 'null_close' END AS reason
FROM expected x LEFT JOIN current_bars b ON b.ticker = x.ticker AND b.trade_date = x.trade_date
WHERE b.ticker IS NULL OR b.close IS NULL"""

BAR_REVISION_SUMMARY_SQL = """WITH versions AS (
  SELECT DISTINCT ON (ticker, trade_date, loaded_at) ticker, trade_date, loaded_at, close FROM daily_bars
)
SELECT ticker, trade_date, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min_null(close, loaded_at) AS first_close, arg_max_null(close, loaded_at) AS last_close
FROM versions GROUP BY ticker, trade_date HAVING count(*) >= 2"""

LATE_BAR_REPORT_SQL = """WITH versions AS (SELECT DISTINCT ticker, trade_date, loaded_at FROM daily_bars)
SELECT ticker, trade_date, loaded_at,
       CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - trade_date AS INTEGER) AS delay_days,
       loaded_at > min(loaded_at) OVER (PARTITION BY ticker, trade_date) AS is_revision
FROM versions QUALIFY CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - trade_date > 3"""

STALE_COMPANY_INFO_SQL = f"""WITH {PARSED_INFO_CTE}, {snapshot_cte(AS_OF)}, {UNIVERSE_CTE}
SELECT u.ticker, s.fetched_at AS last_fetched_at,
       CAST({_d(AS_OF)} - CAST(s.fetched_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS age_days
FROM universe u LEFT JOIN snap s ON s.ticker = u.ticker
WHERE s.ticker IS NULL OR {_d(AS_OF)} - CAST(s.fetched_at AT TIME ZONE 'UTC' AS DATE) > 30"""

SHARED_COMPANY_NAMES_SQL = f"""WITH {PARSED_INFO_CTE}, {snapshot_cte(AS_OF)}
SELECT short_name, count(*) AS ticker_count, list_sort(list(ticker)) AS tickers
FROM snap WHERE short_name IS NOT NULL GROUP BY short_name HAVING count(*) >= 2"""

RECIPIENT_AUDIT_SQL = f"""WITH e AS (
  SELECT email, lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')) AS normalized_email
  FROM subscribers WHERE email IS NOT NULL
)
SELECT normalized_email, count(*) AS subscribers, count(DISTINCT email) AS variants,
       NOT regexp_full_match(normalized_email, '[^@{_WS[1:-1]}]+@[^@{_WS[1:-1]}]+') AS malformed
FROM e GROUP BY normalized_email
HAVING count(*) >= 2 OR NOT regexp_full_match(normalized_email, '[^@{_WS[1:-1]}]+@[^@{_WS[1:-1]}]+')"""

def _recent_union_for(as_of: dt.date) -> str:
    lo = f"> {_d(as_of - dt.timedelta(days=10))} AND trade_date < {_d(as_of)}"
    return f"""WITH {current_bars_cte()},
{PARSED_INFO_CTE},
{snapshot_cte(as_of)},
{UNIVERSE_CTE},
{screened_cte()},
{window_bars_cte(as_of, 50, "wbars")},
{aligned_ctes("wbars", "w")},
{window_bars_cte(as_of, 31, "dbars")},
{aligned_ctes("dbars", "d")}
SELECT 'golden' AS factor, ticker, trade_date AS cross_date FROM w_prev
WHERE {cross_condition("golden", "bridge")} AND trade_date {lo}
UNION ALL
SELECT 'drop', ticker, trade_date FROM d_prev
WHERE {cross_condition("drop", "strict")} AND trade_date {lo}"""


NEW_SIGNALS_VS_PREVIOUS_DAY_SQL = f"""WITH today AS ({SIGNALS_WITH_COMPANY_SQL}),
before AS ({_recent_union_for(AS_OF - dt.timedelta(days=1))})
SELECT t.factor, t.ticker, t.company_name, t.market_cap_crores, t.share_price, t.cross_date
FROM today t ANTI JOIN before b ON b.factor = t.factor AND b.ticker = t.ticker AND b.cross_date = t.cross_date"""

# Jobs whose result SQL states exactly, by job name.
DAILY_RUN_OUTPUTS_SQL = f"""
SELECT 'screened_tickers' AS output, (SELECT count(*) FROM ({SCREEN_UNIVERSE_SQL})) AS row_count
UNION ALL SELECT 'golden_cross_results', (SELECT count(*) FROM ({GOLDEN_CROSS_SCAN_SQL}))
UNION ALL SELECT 'drop_cross_results', (SELECT count(*) FROM ({DROP_CROSS_SCAN_SQL}))
UNION ALL SELECT 'report', (
  SELECT count(DISTINCT coalesce(company_name, ticker)) FROM (
    SELECT company_name, ticker FROM ({GOLDEN_CROSS_SCAN_SQL})
    UNION ALL SELECT company_name, ticker FROM ({DROP_CROSS_SCAN_SQL})))
UNION ALL SELECT 'outbox', (SELECT count(*) FROM subscribers WHERE email IS NOT NULL)
UNION ALL SELECT 'ticker_rejects', (SELECT count(*) FROM ({TICKER_QUARANTINE_SQL}))
UNION ALL SELECT 'bar_rejects', (SELECT count(*) FROM ({BAR_QUARANTINE_SQL}))"""

ADJUSTED_CTES = f"""{HISTORY_CTES},
counted_actions AS (
  SELECT ticker, ex_date, arg_max(shares_before, announced_at) AS b, arg_max(shares_after, announced_at) AS a
  FROM corporate_actions WHERE shares_before > 0 AND shares_after > 0 GROUP BY ticker, ex_date
),
factors AS (
  SELECT h.ticker, h.trade_date, CAST(product(c.b) AS HUGEINT) AS b, CAST(product(c.a) AS HUGEINT) AS a
  FROM h_aligned h JOIN counted_actions c ON c.ticker = h.ticker AND c.ex_date > h.trade_date GROUP BY 1, 2
),
adjusted_bars AS (
  SELECT h.ticker, h.exchange_code, h.trade_date, CASE WHEN f.a IS NULL THEN h.close
    ELSE CAST((2 * CAST(h.close * 1000000 AS HUGEINT) * f.b + f.a) // (2 * f.a) AS DECIMAL(24,0)) * 0.000001 END AS close
  FROM h_aligned h LEFT JOIN factors f ON f.ticker = h.ticker AND f.trade_date = h.trade_date
),
{aligned_ctes("adjusted_bars", "s")},
adjusted AS (
  SELECT 'golden' AS factor, ticker, trade_date AS cross_date FROM s_prev WHERE {cross_condition("golden", "bridge")}
  UNION ALL
  SELECT 'drop', ticker, trade_date FROM s_prev WHERE {cross_condition("drop", "strict")}
)"""

SPLIT_ADJUSTED_CROSS_AUDIT_SQL = f"""WITH {ADJUSTED_CTES}
SELECT factor, ticker, cross_date, h.kept IS NOT NULL AS stored_cross, a.kept IS NOT NULL AS adjusted_cross
FROM (SELECT *, 1 AS kept FROM history) h FULL JOIN (SELECT *, 1 AS kept FROM adjusted) a USING (factor, ticker, cross_date)"""

INDEX_STRATEGY_BACKTEST_SQL = f"""WITH {ADJUSTED_CTES}, {UNIVERSE_CTE},
traded AS (
  SELECT ticker, trade_date, CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS DOUBLE) AS ratio
  FROM adjusted_bars WHERE close IS NOT NULL
),
returns AS (
  SELECT t.ticker, t.trade_date, t.ratio - 1 AS change, coalesce(c.factor = 'golden', false) AS held
  FROM traded t ASOF LEFT JOIN adjusted c ON c.ticker = t.ticker AND t.trade_date > c.cross_date
  WHERE t.ratio BETWEEN 0.5 AND 2
),
listed AS (SELECT DISTINCT index_code, ticker FROM members WHERE ticker <> ''),
candidates AS (SELECT index_code, ticker FROM listed UNION SELECT index_code, ticker FROM index_changes),
belonging AS (
  SELECT p.index_code, r.* FROM candidates p JOIN returns r ON r.ticker = p.ticker
  LEFT JOIN listed l ON l.index_code = p.index_code AND l.ticker = p.ticker
  ASOF LEFT JOIN (SELECT DISTINCT index_code, ticker, effective_date, added FROM index_changes) c
    ON c.index_code = p.index_code AND c.ticker = p.ticker AND r.trade_date < c.effective_date
  WHERE coalesce(NOT c.added, l.ticker IS NOT NULL)
),
days AS (
  SELECT index_code, trade_date, count(*) AS members, count(*) FILTER (held) AS held, avg(change) AS index_return,
         coalesce(avg(change) FILTER (held), 0) AS strategy_return
  FROM belonging GROUP BY 1, 2
)
SELECT *, product(1 + index_return) OVER w, product(1 + strategy_return) OVER w
FROM days WINDOW w AS (PARTITION BY index_code ORDER BY trade_date)"""

# Current bars on today's share count, unrounded.
TODAYS_BARS_CTES = f"""{ADJUSTED_CTES},
todays_bars AS (
  SELECT b.ticker, b.trade_date, b.open * f AS open, b.high * f AS high, b.low * f AS low, b.close * f AS close,
         b.volume / f AS volume, f AS price_factor, n AS actions
  FROM current_bars b JOIN (
    SELECT b.ticker, b.trade_date, coalesce(product(c.b / c.a), 1) AS f, CAST(count(c.b) AS INTEGER) AS n
    FROM current_bars b LEFT JOIN counted_actions c ON c.ticker = b.ticker AND c.ex_date > b.trade_date GROUP BY 1, 2
  ) USING (ticker, trade_date)
)"""

ADJUSTED_BAR_INGEST_SQL = f"WITH {TODAYS_BARS_CTES} SELECT * FROM todays_bars"

CROSS_EVENT_STUDY_SQL = f"""WITH {ADJUSTED_CTES},
traded AS (
  SELECT ticker, trade_date, CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS DOUBLE) AS ratio
  FROM adjusted_bars WHERE close IS NOT NULL
),
numbered AS (
  SELECT a.ticker, a.exchange_code, a.trade_date, t.ratio - 1 AS change,
         row_number() OVER (PARTITION BY a.ticker ORDER BY a.trade_date) AS n
  FROM adjusted_bars a LEFT JOIN traded t ON t.ticker = a.ticker AND t.trade_date = a.trade_date AND t.ratio BETWEEN 0.5 AND 2
),
excess AS (SELECT *, change - avg(change) OVER (PARTITION BY exchange_code, trade_date) AS excess FROM numbered),
studied AS (
  SELECT c.factor, CAST(e.n - o.n AS INTEGER) AS session_offset, count(*) AS crosses, avg(e.excess) AS mean_excess,
         stddev_samp(e.excess) / sqrt(count(*)) AS standard_error
  FROM adjusted c JOIN excess o ON o.ticker = c.ticker AND o.trade_date = c.cross_date
  JOIN excess e ON e.ticker = c.ticker AND e.n BETWEEN o.n - 10 AND o.n + 21
  WHERE e.excess IS NOT NULL GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY factor ORDER BY session_offset) FROM studied"""

MULTI_FACTOR_SHORTLIST_SQL = f"""WITH {TODAYS_BARS_CTES},
signals AS ({SIGNALS_WITH_COMPANY_SQL}), screened AS ({SCREEN_UNIVERSE_SQL}), info AS ({COMPANY_INFO_AS_OF_SQL}),
closes AS (
  SELECT ticker, trade_date, CAST(close AS DECIMAL(18,6)) AS now, max(CAST(close AS DECIMAL(18,6))) OVER w AS top, count(*) OVER w AS n
  FROM todays_bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
),
volumes AS (
  SELECT ticker, trade_date, volume AS now, avg(volume) OVER w AS usual, count(*) OVER w AS n
  FROM todays_bars WHERE volume IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING)
),
signs AS (
  SELECT factor, ticker, cross_date AS day FROM signals
  UNION ALL SELECT 'high', ticker, trade_date FROM closes WHERE n = 252 AND now > top
  UNION ALL SELECT 'volume', ticker, trade_date FROM volumes WHERE n = 21 AND now > 3 * usual
)
SELECT s.ticker, any_value(i.short_name), any_value(CASE WHEN i.market_cap <> 0 THEN i.market_cap / 1e7 END), any_value(i.current_price),
       CAST(count(DISTINCT factor) AS INTEGER), max(day) FILTER (factor = 'golden'), max(day) FILTER (factor = 'drop'),
       max(day) FILTER (factor = 'high'), max(day) FILTER (factor = 'volume')
FROM signs s JOIN info i USING (ticker)
WHERE s.ticker IN (SELECT ticker FROM screened) AND day BETWEEN DATE '{AS_OF}' - 9 AND DATE '{AS_OF}' - 1
GROUP BY s.ticker"""

WALK_FORWARD_MEAN_LENGTHS_SQL = f"""WITH grid AS ({MA_PARAMETER_GRID_SQL}), {HISTORY_CTES},
trades AS (
  SELECT g.fast, g.slow, h.exchange_code, g.cross_date AS entry, x.cross_date AS exit,
         CAST(o.close AS DOUBLE) / CAST(h.close AS DOUBLE) - 1 AS change
  FROM (SELECT * FROM grid WHERE factor = 'golden') g
  ASOF JOIN (SELECT * FROM grid WHERE factor = 'drop') x
    ON x.fast = g.fast AND x.slow = g.slow AND x.ticker = g.ticker AND g.cross_date < x.cross_date
  JOIN h_aligned h ON h.ticker = g.ticker AND h.trade_date = g.cross_date
  JOIN h_aligned o ON o.ticker = g.ticker AND o.trade_date = x.cross_date
),
quarters AS (
  SELECT CAST(q AS DATE) AS q FROM (SELECT unnest(generate_series(
    date_trunc('quarter', min(trade_date)), CAST(max(trade_date) AS TIMESTAMP), INTERVAL 3 MONTH)) AS q FROM current_bars)
),
training AS (
  SELECT exchange_code, q, fast, slow, count(*) AS n, avg(change) AS change
  FROM quarters JOIN trades ON entry >= q - INTERVAL 12 MONTH AND exit < q GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY exchange_code, q ORDER BY round(change, 9) DESC, fast, slow) AS place FROM training)
SELECT b.exchange_code, b.q, b.fast, b.slow, b.n, b.change, count(t.entry), avg(t.change)
FROM best b LEFT JOIN trades t ON t.exchange_code = b.exchange_code AND t.fast = b.fast AND t.slow = b.slow
  AND t.entry >= b.q AND t.entry < b.q + INTERVAL 3 MONTH
WHERE place = 1 GROUP BY ALL"""


ORACLE = {
    "bar_ingest_upsert": BAR_INGEST_UPSERT_SQL,
    "bar_quarantine": BAR_QUARANTINE_SQL,
    "company_info_ingest": COMPANY_INFO_INGEST_SQL,
    "company_info_quarantine": COMPANY_INFO_QUARANTINE_SQL,
    "universe_ingest": UNIVERSE_INGEST_SQL,
    "universe_tickers": UNIVERSE_TICKERS_SQL,
    "company_info_as_of": COMPANY_INFO_AS_OF_SQL,
    "subscriber_recipients": SUBSCRIBER_RECIPIENTS_SQL,
    "screen_universe": SCREEN_UNIVERSE_SQL,
    "market_cap_filter": MARKET_CAP_FILTER_SQL,
    "market_cap_crores": MARKET_CAP_CRORES_SQL,
    "index_screen": INDEX_SCREEN_SQL,
    "ticker_quarantine": TICKER_QUARANTINE_SQL,
    "scan_window_bars": SCAN_WINDOW_BARS_SQL,
    "screened_bars": SCREENED_BARS_SQL,
    "calendar_aligned_bars": CALENDAR_ALIGNED_BARS_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "valid_average_bars": VALID_AVERAGE_BARS_SQL,
    "golden_cross_all": GOLDEN_CROSS_ALL_SQL,
    "drop_cross_all": DROP_CROSS_ALL_SQL,
    "recent_crosses_union": RECENT_CROSSES_UNION_SQL,
    "signals_with_company": SIGNALS_WITH_COMPANY_SQL,
    "golden_cross_scan": GOLDEN_CROSS_SCAN_SQL,
    "drop_cross_scan": DROP_CROSS_SCAN_SQL,
    "golden_cross_lookback_365": GOLDEN_CROSS_LOOKBACK_365_SQL,
    "golden_cross_strict_gaps": GOLDEN_CROSS_STRICT_GAPS_SQL,
    "drop_cross_warmup_40": DROP_CROSS_WARMUP_40_SQL,
    "top_market_cap_crossers": TOP_MARKET_CAP_CROSSERS_SQL,
    "new_signals_vs_previous_day": NEW_SIGNALS_VS_PREVIOUS_DAY_SQL,
    "cross_history": CROSS_HISTORY_SQL,
    "latest_regime": LATEST_REGIME_SQL,
    "market_breadth_daily": MARKET_BREADTH_DAILY_SQL,
    "exchange_cross_summary": EXCHANGE_CROSS_SUMMARY_SQL,
    "cross_forward_returns": CROSS_FORWARD_RETURNS_SQL,
    "signal_hit_rate": SIGNAL_HIT_RATE_SQL,
    "ma_parameter_grid": MA_PARAMETER_GRID_SQL,
    "crosses_per_day": CROSSES_PER_DAY_SQL,
    "whipsaw_tickers": WHIPSAW_TICKERS_SQL,
    "regime_segments": REGIME_SEGMENTS_SQL,
    "cross_signal_persistence": CROSS_SIGNAL_PERSISTENCE_SQL,
    "daily_run_outputs": DAILY_RUN_OUTPUTS_SQL,
    "bar_gap_report": BAR_GAP_REPORT_SQL,
    "bar_revision_summary": BAR_REVISION_SUMMARY_SQL,
    "late_bar_report": LATE_BAR_REPORT_SQL,
    "stale_company_info": STALE_COMPANY_INFO_SQL,
    "shared_company_names": SHARED_COMPANY_NAMES_SQL,
    "recipient_audit": RECIPIENT_AUDIT_SQL,
    "split_adjusted_cross_audit": SPLIT_ADJUSTED_CROSS_AUDIT_SQL,
    "index_strategy_backtest": INDEX_STRATEGY_BACKTEST_SQL,
    "adjusted_bar_ingest": ADJUSTED_BAR_INGEST_SQL,
    "cross_event_study": CROSS_EVENT_STUDY_SQL,
    "multi_factor_shortlist": MULTI_FACTOR_SHORTLIST_SQL,
    "walk_forward_mean_lengths": WALK_FORWARD_MEAN_LENGTHS_SQL,
}
