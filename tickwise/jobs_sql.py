"""DuckDB SQL stating the result of every job whose result SQL can state exactly.

Each constant is DuckDB SQL over the stored tables registered as views under
their table names, with the same default parameters as ``tickwise.jobs``.
The tests run every job next to its SQL and compare the results. Jobs whose
result is random (placebo shuffles), approximate (sketches) or produced by
parsing HTML have no constant here.
"""

from __future__ import annotations

# --- shared pieces -----------------------------------------------------------

# Canonical ticker: footnotes removed, edge white space (Unicode too) trimmed,
# upper-cased, blank -> NULL.
_EDGE = r"^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$"


def _clean(col: str) -> str:
    return (
        f"nullif(upper(regexp_replace(regexp_replace({col}, '\\[.*?\\]', '', 'g'), "
        f"'{_EDGE}', '', 'g')), '')"
    )


def _plain(col: str) -> str:
    """A company name in lower case with single spaces, blank -> NULL."""
    return f"nullif(lower(regexp_replace(regexp_replace({col}, '{_EDGE}', '', 'g'), '\\s+', ' ', 'g')), '')"


# NaN is tested through its text form throughout: DuckDB's Parquet filter
# pushdown loses NaN rows under isnan() filters.
_LATEST = "pull_id DESC, pulled_at DESC, provider DESC, source_file DESC"


def _current(source: str) -> str:
    return f"""cur AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {_LATEST}) = 1
)"""


_CUR = _current("price_pulls")

_CAL = """cal AS (
  SELECT session_date, row_number() OVER (ORDER BY session_date) AS sid
  FROM (SELECT DISTINCT session_date FROM sessions)
)"""


def _panel(holdout: str | None, source: str = "price_pulls") -> str:
    cut = f"WHERE c.date < DATE '{holdout}'" if holdout else ""
    return f"""{_current(source)},
{_CAL},
bars AS (
  SELECT c.ticker, cal.sid, cal.session_date AS date,
         CASE WHEN (CAST(c.adj_close AS VARCHAR) = 'nan') THEN NULL ELSE c.adj_close END AS adj_close,
         c.volume
  FROM cur c JOIN cal ON c.date = cal.session_date {cut}
),
span AS (SELECT ticker, min(sid) AS lo, max(sid) AS hi FROM bars GROUP BY ticker),
grid AS (SELECT s.ticker, cal.sid, cal.session_date AS date FROM span s JOIN cal ON cal.sid BETWEEN s.lo AND s.hi),
panel AS (
  SELECT g.ticker, g.sid, g.date, b.adj_close, b.volume, b.ticker IS NULL AS is_gap,
         last_value(CASE WHEN b.adj_close > 0 THEN b.adj_close END IGNORE NULLS)
           OVER (PARTITION BY g.ticker ORDER BY g.sid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
  FROM grid g LEFT JOIN bars b ON b.ticker = g.ticker AND b.sid = g.sid
)"""


def _features(holdout: str | None) -> str:
    """Panel plus every gold feature (windows per ticker in session order)."""
    return f"""{_panel(holdout)},
f1 AS (
  SELECT *,
    p / lag(p, 1) OVER w - 1 AS ret_1,
    p / lag(p, 5) OVER w - 1 AS ret_5,
    p / lag(p, 20) OVER w - 1 AS ret_20,
    p / lag(p, 60) OVER w - 1 AS ret_60,
    p / lag(p, 252) OVER w - 1 AS ret_252,
    lag(p, 21) OVER w / lag(p, 252) OVER w - 1 AS mom_12_1,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS avg_volume_20,
    CASE WHEN count(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) = 20
          AND volume IS NOT NULL
          AND avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) <> 0
         THEN volume / avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) END AS abnormal_volume,
    CASE WHEN count(p) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) = 252
         THEN p / max(p) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) - 1 END AS dist_high_252,
    CASE WHEN p IS NOT NULL
         THEN p / max(p) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS drawdown,
    lead(p, 1) OVER w / p - 1 AS fwd_1,
    lead(p, 5) OVER w / p - 1 AS fwd_5,
    lead(p, 21) OVER w / p - 1 AS fwd_21
  FROM panel
  WINDOW w AS (PARTITION BY ticker ORDER BY sid)
),
feat AS (
  SELECT *, -ret_5 AS rev_5,
    CASE WHEN count(ret_1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(ret_1) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) * sqrt(252) END AS vol_20
  FROM f1
  WINDOW w AS (PARTITION BY ticker ORDER BY sid)
)"""


_NOTE_PRE = "member before the change log begins"
_NOTE_RENAME = (
    "added, never removed, yet not in the current list — likely a ticker rename; end date unknown"
)
_NOTE_READDED = (
    "in the current list but the last logged event is a removal — re-addition not logged; "
    "start date unknown"
)

_MEMBERSHIP = f"""lc AS (SELECT * FROM index_changes WHERE pull_id = (SELECT max(pull_id) FROM index_changes)),
ev AS (
  SELECT * FROM (
    SELECT {_clean('removed_ticker')} AS ticker, date, 'remove' AS kind FROM lc
    UNION ALL
    SELECT {_clean('added_ticker')} AS ticker, date, 'add' AS kind FROM lc
  ) WHERE ticker IS NOT NULL
),
curl AS (
  SELECT DISTINCT {_clean('ticker')} AS ticker FROM index_constituents
  WHERE pull_id = (SELECT max(pull_id) FROM index_constituents) AND {_clean('ticker')} IS NOT NULL
),
ord AS (
  SELECT *, lag(kind) OVER (PARTITION BY ticker ORDER BY date, CASE WHEN kind = 'remove' THEN 0 ELSE 1 END) AS prev
  FROM ev
),
eff AS (SELECT ticker, date, kind FROM ord WHERE NOT (kind = 'add' AND coalesce(prev = 'add', false))),
mk AS (
  SELECT ticker, date, kind,
    lag(kind) OVER w AS pk, lag(date) OVER w AS pd, lead(kind) OVER w IS NULL AS is_last
  FROM eff WINDOW w AS (PARTITION BY ticker ORDER BY date, CASE WHEN kind = 'remove' THEN 0 ELSE 1 END)
),
iv AS (
  SELECT ticker, CASE WHEN pk = 'add' THEN pd END AS start_date, date AS end_date,
         CASE WHEN pk = 'add' THEN NULL ELSE '{_NOTE_PRE}' END AS note
  FROM mk WHERE kind = 'remove'
  UNION ALL
  SELECT mk.ticker, mk.date, CAST(NULL AS DATE),
         CASE WHEN c.ticker IS NOT NULL THEN NULL ELSE '{_NOTE_RENAME}' END
  FROM mk LEFT JOIN curl c ON c.ticker = mk.ticker WHERE mk.is_last AND mk.kind = 'add'
  UNION ALL
  SELECT mk.ticker, CAST(NULL AS DATE), CAST(NULL AS DATE), '{_NOTE_READDED}'
  FROM mk JOIN curl c ON c.ticker = mk.ticker WHERE mk.is_last AND mk.kind = 'remove'
  UNION ALL
  SELECT ticker, CAST(NULL AS DATE), CAST(NULL AS DATE), NULL FROM curl
  WHERE ticker NOT IN (SELECT ticker FROM ev)
)"""

_COVERS = "(iv.start_date IS NULL OR iv.start_date <= {d}) AND (iv.end_date IS NULL OR iv.end_date > {d})"


def _ranked(signal: str, horizon: int, holdout: str | None, groups: str = "date", min_names: int = 10) -> str:
    """Member cross-section with deciles per group (default: per date)."""
    return f"""{_features(holdout)},
{_MEMBERSHIP},
xs AS (
  SELECT f.ticker, f.date, f.{signal} AS signal, f.fwd_{horizon} AS fwd FROM feat f
  WHERE f.{signal} IS NOT NULL
    AND EXISTS (SELECT 1 FROM iv WHERE iv.ticker = f.ticker AND {_COVERS.format(d='f.date')})
),
xs2 AS (SELECT *, count(*) OVER (PARTITION BY {groups}) AS n FROM xs),
ranked AS (
  SELECT *, ntile(10) OVER (PARTITION BY {groups} ORDER BY signal, ticker) AS decile,
         percent_rank() OVER (PARTITION BY {groups} ORDER BY signal) AS pct_rank
  FROM xs2 WHERE n >= {min_names}
)"""


def _spreads(signal: str, horizon: int, holdout: str | None) -> str:
    return f"""{_ranked(signal, horizon, holdout)},
spreads AS (
  SELECT date, count(*) AS n_names,
    avg(CASE WHEN decile = 10 THEN fwd END) AS top_mean,
    avg(CASE WHEN decile = 1 THEN fwd END) AS bottom_mean,
    avg(CASE WHEN decile = 10 THEN fwd END) - avg(CASE WHEN decile = 1 THEN fwd END) AS spread,
    count(*) FILTER (WHERE fwd IS NULL) AS missing_fwd
  FROM ranked GROUP BY date
)"""


def _stats(source: str, group: str = "") -> str:
    sel = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    return f"""SELECT {sel}count(*) AS n_dates, avg(spread) AS mean_spread, median(spread) AS median_spread,
  avg(CASE WHEN spread > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM {source} WHERE spread IS NOT NULL {by}"""


def _newey_west(source: str, lag: int) -> str:
    """CTEs ending in ``nw`` (n, mean, se, nw_t, lag) over the spreads in ``source``."""
    lags = ",\n    ".join(f"d * lag(d, {j}) OVER (ORDER BY date) AS g{j}" for j in range(1, lag + 1))
    sums = ", ".join(f"sum(g{j}) AS g{j}" for j in range(1, lag + 1))
    var = " + ".join(
        ["g.g0 / s.T"] + [f"2 * {1 - j / (lag + 1)!r} * coalesce(g.g{j}, 0) / s.T" for j in range(1, lag + 1)]
    )
    return f"""x AS (SELECT date, spread FROM {source} WHERE spread IS NOT NULL),
st AS (SELECT count(*) AS T, avg(spread) AS m FROM x),
dv AS (SELECT x.date, x.spread - st.m AS d FROM x, st),
pr AS (SELECT d * d AS g0,
    {lags}
  FROM dv),
g AS (SELECT sum(g0) AS g0, {sums} FROM pr),
se AS (SELECT s.T, s.m, sqrt(({var}) / s.T) AS se FROM st s, g),
nw AS (
  SELECT CAST(T AS BIGINT) AS n, m AS mean,
    CASE WHEN T > {lag} AND se <> 0 THEN se END AS se,
    CASE WHEN T > {lag} AND se <> 0 THEN m / se END AS nw_t,
    CAST({lag} AS INTEGER) AS lag
  FROM se
)"""


# --- landing zone ---------------------------------------------------------------

DEDUP_LATEST_BARS = f"WITH {_CUR} SELECT * FROM cur"

DEDUP_LATEST_ACTIONS = f"""SELECT * FROM action_pulls
QUALIFY row_number() OVER (PARTITION BY ticker, date, action_type ORDER BY {_LATEST}) = 1"""

COMPACT_PULLS = DEDUP_LATEST_BARS

LATEST_CONSTITUENT_PULL = """SELECT * FROM index_constituents
WHERE pull_id = (SELECT max(pull_id) FROM index_constituents)"""

LATEST_PRICE_DATES = "SELECT ticker, max(date) AS last_date FROM price_pulls GROUP BY ticker"

BRONZE_PRICES = """SELECT *, 'prices/provider=' || provider || '/pull_id=' || pull_id || '/' || source_file AS source_path,
  TIMESTAMPTZ '2026-09-21 00:00:00+00' AS loaded_at
FROM price_pulls"""

SILVER_BARS = f"""WITH {_CUR}
SELECT ticker, date,
  CASE WHEN (CAST(open AS VARCHAR) = 'nan') THEN NULL ELSE open END AS open,
  CASE WHEN (CAST(high AS VARCHAR) = 'nan') THEN NULL ELSE high END AS high,
  CASE WHEN (CAST(low AS VARCHAR) = 'nan') THEN NULL ELSE low END AS low,
  CASE WHEN (CAST(close AS VARCHAR) = 'nan') THEN NULL ELSE close END AS close,
  CASE WHEN (CAST(adj_close AS VARCHAR) = 'nan') THEN NULL ELSE adj_close END AS adj_close,
  volume, provider, pull_id
FROM cur"""

# --- audits ------------------------------------------------------------------------

PULL_RESTATEMENTS = """WITH kept AS (
  SELECT * FROM price_pulls
  QUALIFY row_number() OVER (PARTITION BY provider, pull_id, ticker, date ORDER BY pulled_at DESC, source_file DESC) = 1
),
cmp AS (
  SELECT provider, ticker, date, pull_id,
    lag(pull_id) OVER w AS prev_pull_id, close, lag(close) OVER w AS prev_close,
    volume, lag(volume) OVER w AS prev_volume
  FROM kept WINDOW w AS (PARTITION BY provider, ticker, date ORDER BY pull_id)
)
SELECT * FROM cmp
WHERE prev_pull_id IS NOT NULL
  AND (close IS DISTINCT FROM prev_close OR volume IS DISTINCT FROM prev_volume)"""

PULL_SUMMARY = """WITH k AS (SELECT DISTINCT provider, pull_id, ticker, date FROM price_pulls),
f AS (SELECT ticker, date, min(pull_id) AS first_pull FROM price_pulls GROUP BY ticker, date),
nk AS (
  SELECT k.provider, k.pull_id, count(*) AS new_keys
  FROM k JOIN f ON k.ticker = f.ticker AND k.date = f.date AND k.pull_id = f.first_pull
  GROUP BY k.provider, k.pull_id
)
SELECT p.provider, p.pull_id, count(*) AS rows, count(DISTINCT ticker) AS tickers,
  count(DISTINCT source_file) AS files, min(date) AS first_date, max(date) AS last_date,
  coalesce(any_value(nk.new_keys), 0) AS new_keys
FROM price_pulls p LEFT JOIN nk ON nk.provider = p.provider AND nk.pull_id = p.pull_id
GROUP BY p.provider, p.pull_id"""

PARTIAL_PULLS = """SELECT provider, pull_id, count(DISTINCT source_file) AS files, count(*) AS rows
FROM price_pulls p
WHERE NOT EXISTS (
  SELECT 1 FROM ingest_log l
  WHERE l.provider = p.provider AND l.pull_id = p.pull_id AND l.dataset = 'prices')
GROUP BY provider, pull_id"""

LOG_LANDED_RECONCILIATION = """WITH lg AS (
  SELECT provider, pull_id, ticker, sum(rows) AS logged_rows FROM ingest_log
  WHERE dataset = 'prices' AND status = 'ok' GROUP BY provider, pull_id, ticker
),
ld AS (SELECT provider, pull_id, ticker, count(*) AS landed_rows FROM price_pulls GROUP BY provider, pull_id, ticker)
SELECT coalesce(lg.provider, ld.provider) AS provider, coalesce(lg.pull_id, ld.pull_id) AS pull_id,
  coalesce(lg.ticker, ld.ticker) AS ticker,
  CAST(coalesce(lg.logged_rows, 0) AS BIGINT) AS logged_rows, coalesce(ld.landed_rows, 0) AS landed_rows
FROM lg FULL OUTER JOIN ld
  ON lg.provider IS NOT DISTINCT FROM ld.provider AND lg.pull_id IS NOT DISTINCT FROM ld.pull_id
 AND lg.ticker IS NOT DISTINCT FROM ld.ticker
WHERE coalesce(lg.logged_rows, 0) <> coalesce(ld.landed_rows, 0)"""

INGEST_STATUS_COUNTS = """SELECT status, count(*) AS tickers FROM ingest_log WHERE dataset = 'prices' GROUP BY status"""

# --- coverage -------------------------------------------------------------------------

HISTORY_COVERAGE = f"""WITH {_CUR}
SELECT ticker, count(*) AS trading_days, min(date) AS first_date, max(date) AS last_date
FROM cur GROUP BY ticker ORDER BY trading_days DESC, ticker LIMIT 20"""

_SECTORS = """sec AS (
  SELECT DISTINCT ticker, gics_sector FROM index_constituents
  WHERE pull_id = (SELECT max(pull_id) FROM index_constituents) AND ticker IS NOT NULL
)"""

SECTOR_COVERAGE = f"""WITH {_CUR}, {_SECTORS}
SELECT s.gics_sector, count(DISTINCT c.ticker) AS tickers_with_data, count(*) AS rows
FROM cur c JOIN sec s ON s.ticker = c.ticker GROUP BY s.gics_sector"""

_PIT = f"""{_CUR},
{_MEMBERSHIP},
pit AS (
  SELECT c.ticker, c.date, c.close, c.adj_close, c.volume FROM cur c
  WHERE EXISTS (SELECT 1 FROM iv WHERE iv.ticker = c.ticker AND {_COVERS.format(d='c.date')})
)"""

PIT_PANEL = f"WITH {_PIT} SELECT * FROM pit"

PIT_SECTOR_COVERAGE = f"""WITH {_PIT}, {_SECTORS}
SELECT s.gics_sector, count(DISTINCT p.ticker) AS tickers_with_data, count(*) AS rows
FROM pit p JOIN sec s ON s.ticker = p.ticker GROUP BY s.gics_sector"""

_MONTH_END = f"""{_CUR},
me AS (
  SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, date AS month_end, close, adj_close
  FROM cur
  QUALIFY row_number() OVER (PARTITION BY ticker, date_trunc('month', date) ORDER BY date DESC) = 1
)"""

MONTH_END_CLOSE = f"WITH {_MONTH_END} SELECT * FROM me"

MONTHLY_RETURNS = f"""WITH {_MONTH_END},
v AS (
  SELECT ticker, month, CASE WHEN NOT (CAST(adj_close AS VARCHAR) = 'nan') AND adj_close > 0 THEN adj_close END AS p FROM me
),
l AS (SELECT *, lag(month) OVER w AS pm, lag(p) OVER w AS pp FROM v WINDOW w AS (PARTITION BY ticker ORDER BY month))
SELECT ticker, month, CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN p / pp - 1 END AS ret FROM l"""

STALE_PRICES = """WITH names AS (
  SELECT DISTINCT ticker FROM index_constituents
  WHERE pull_id = (SELECT max(pull_id) FROM index_constituents) AND ticker IS NOT NULL
),
hw AS (SELECT ticker, max(date) AS last_date FROM price_pulls GROUP BY ticker),
j AS (
  SELECT n.ticker, h.last_date,
    CASE WHEN h.last_date IS NOT NULL THEN
      (SELECT count(*) FROM sessions s WHERE s.session_date > h.last_date AND s.session_date <= DATE '2026-09-18')
    END AS sessions_behind
  FROM names n LEFT JOIN hw h ON h.ticker = n.ticker
)
SELECT ticker, last_date, CAST(sessions_behind AS BIGINT) AS sessions_behind FROM j
WHERE last_date IS NULL OR sessions_behind > 5"""

SURVIVORSHIP_REPORT = f"""WITH {_MEMBERSHIP},
mem AS (SELECT DISTINCT ticker FROM iv WHERE end_date IS NULL OR end_date > DATE '2004-01-01'),
priced AS (SELECT DISTINCT ticker FROM price_pulls WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) = 'nan')),
c AS (SELECT count(*) AS members, count(p.ticker) AS with_prices FROM mem m LEFT JOIN priced p ON p.ticker = m.ticker)
SELECT members, with_prices, members - with_prices AS without_prices,
  CASE WHEN members > 0 THEN (members - with_prices) / members END AS missing_share FROM c"""

COVERAGE_GAPS = f"""WITH {_panel(None)},
runs AS (
  SELECT ticker, sid, date, is_gap,
    sid - row_number() OVER (PARTITION BY ticker, is_gap ORDER BY sid) AS grp
  FROM panel
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS sessions
FROM runs WHERE is_gap GROUP BY ticker, grp"""

ALIGN_CALENDAR = f"WITH {_panel(None)} SELECT ticker, date, adj_close, is_gap, p FROM panel"

HOLDOUT_GATE = f"WITH {_panel('2023-01-01')} SELECT ticker, date, adj_close, is_gap, p FROM panel"

DQ_RESULTS = f"""WITH {_panel(None)},
k AS (SELECT count(*) AS n FROM price_pulls GROUP BY provider, pull_id, ticker, date),
flag AS (
  SELECT c.*, s.session_date IS NOT NULL AS on_cal,
    (open IS NULL OR (CAST(open AS VARCHAR) = 'nan') OR high IS NULL OR (CAST(high AS VARCHAR) = 'nan') OR low IS NULL OR (CAST(low AS VARCHAR) = 'nan')
      OR close IS NULL OR (CAST(close AS VARCHAR) = 'nan') OR adj_close IS NULL OR (CAST(adj_close AS VARCHAR) = 'nan')) AS null_price,
    (coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
      OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false)) AS non_positive,
    (open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND NOT (low <= least(open, close) AND least(open, close) <= greatest(open, close)
               AND greatest(open, close) <= high)) AS bad_order
  FROM cur c LEFT JOIN sessions s ON s.session_date = c.date
),
mv AS (
  SELECT CASE WHEN (CAST(close AS VARCHAR) = 'nan') THEN NULL ELSE close END AS c,
    lag(CASE WHEN (CAST(close AS VARCHAR) = 'nan') THEN NULL ELSE close END) OVER (PARTITION BY ticker ORDER BY date) AS pc
  FROM cur
)
SELECT 'duplicate_key' AS rule, CAST(sum(n) AS BIGINT) AS checked, CAST(sum(n - 1) AS BIGINT) AS failed FROM k
UNION ALL SELECT 'null_price', count(*), count(*) FILTER (WHERE null_price) FROM flag
UNION ALL SELECT 'non_positive_price', count(*), count(*) FILTER (WHERE non_positive) FROM flag
UNION ALL SELECT 'ohlc_order', count(*), count(*) FILTER (WHERE bad_order) FROM flag
UNION ALL SELECT 'negative_volume', count(*), count(*) FILTER (WHERE volume < 0) FROM flag
UNION ALL SELECT 'off_calendar', count(*), count(*) FILTER (WHERE NOT on_cal) FROM flag
UNION ALL SELECT 'extreme_move', count(*) FILTER (WHERE c > 0 AND pc > 0),
  count(*) FILTER (WHERE c > 0 AND pc > 0 AND abs(c / pc - 1) > 0.5) FROM mv
UNION ALL SELECT 'gap', count(*), count(*) FILTER (WHERE is_gap) FROM panel"""

_FACTORS = f"""{_CUR},
acts AS (
  SELECT * FROM action_pulls
  QUALIFY row_number() OVER (PARTITION BY ticker, date, action_type ORDER BY {_LATEST}) = 1
),
divs AS (
  SELECT a.ticker, a.date AS e, a.value AS v,
    (SELECT c.close FROM cur c
      WHERE c.ticker = a.ticker AND c.date < a.date AND NOT (CAST(c.close AS VARCHAR) = 'nan') AND c.close > 0
      ORDER BY c.date DESC LIMIT 1) AS ref
  FROM acts a WHERE a.action_type = 'dividend' AND a.value IS NOT NULL
),
df AS (
  SELECT ticker, e, CASE WHEN ref IS NOT NULL AND 1 - v / ref > 0 AND 1 - v / ref <= 1 THEN 1 - v / ref ELSE 1.0 END AS f
  FROM divs
),
sp AS (SELECT ticker, date AS e, value AS f FROM acts WHERE action_type = 'split' AND value IS NOT NULL),
factors AS (
  SELECT c.ticker, c.date,
    coalesce((SELECT product(f) FROM df WHERE df.ticker = c.ticker AND df.e > c.date), 1.0) AS div_factor,
    coalesce((SELECT product(f) FROM sp WHERE sp.ticker = c.ticker AND sp.e > c.date), 1.0) AS split_factor
  FROM cur c
)"""

ADJUSTMENT_FACTORS = f"WITH {_FACTORS} SELECT ticker, date, div_factor, split_factor FROM factors"

ADJ_CLOSE_CHECK = f"""WITH {_FACTORS},
u AS (
  SELECT c.ticker, c.date, c.close * f.div_factor AS a, c.adj_close AS b
  FROM cur c JOIN factors f ON f.ticker = c.ticker AND f.date = c.date
  WHERE c.close > 0 AND NOT (CAST(c.close AS VARCHAR) = 'nan') AND c.adj_close > 0 AND NOT (CAST(c.adj_close AS VARCHAR) = 'nan')
),
s AS (
  SELECT ticker, date,
    a / last_value(a) OVER w AS expected, b / last_value(b) OVER w AS vendor
  FROM u WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, date, expected, vendor, abs(expected / vendor - 1) AS rel_diff FROM s
WHERE abs(expected / vendor - 1) > 0.001"""

# --- features ----------------------------------------------------------------------------

TRAILING_RETURNS = f"WITH {_features(None)} SELECT ticker, date, ret_1, ret_5, ret_20, ret_60, ret_252 FROM feat"
MOMENTUM_12_1 = f"WITH {_features(None)} SELECT ticker, date, mom_12_1 FROM feat"
SHORT_TERM_REVERSAL = f"WITH {_features(None)} SELECT ticker, date, rev_5 FROM feat"
ROLLING_VOLATILITY = f"WITH {_features(None)} SELECT ticker, date, vol_20 FROM feat"
ROLLING_VOLUME = f"WITH {_features(None)} SELECT ticker, date, avg_volume_20 FROM feat"
ABNORMAL_VOLUME = f"WITH {_features(None)} SELECT ticker, date, abnormal_volume FROM feat"
DISTANCE_FROM_HIGH = f"WITH {_features(None)} SELECT ticker, date, dist_high_252 FROM feat"
DRAWDOWN = f"WITH {_features(None)} SELECT ticker, date, drawdown FROM feat"
FORWARD_RETURNS = f"WITH {_features('2023-01-01')} SELECT ticker, date, fwd_1, fwd_5, fwd_21 FROM feat"
GOLD_FEATURES = f"""WITH {_features('2023-01-01')}
SELECT ticker, date, ret_1, ret_5, ret_20, ret_60, ret_252, mom_12_1, rev_5, vol_20, avg_volume_20,
  abnormal_volume, dist_high_252, drawdown, fwd_1, fwd_5, fwd_21 FROM feat"""

_TABLES = {
    "bronze_prices": BRONZE_PRICES,
    "silver_bars": SILVER_BARS,
    "silver_actions": DEDUP_LATEST_ACTIONS,
    "gold_features": GOLD_FEATURES,
}
LAKEHOUSE_REPORT = "\nUNION ALL\n".join(
    [
        f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT ticker) AS tickers, "
        f"min(date) AS first_date, max(date) AS last_date FROM ({table})"
        for name, table in _TABLES.items()
    ]
    + [f"SELECT 'dq_results', count(*), NULL, NULL, NULL FROM ({DQ_RESULTS})"]
)

GOLD_CHANGES = f"""WITH later AS (WITH {_panel('2023-01-01')} SELECT ticker, date, p, volume FROM panel),
earlier AS (
  WITH {_panel('2023-01-01', "(SELECT * FROM price_pulls WHERE pull_id < (SELECT max(pull_id) FROM price_pulls))")}
  SELECT ticker, date, p, volume FROM panel
)
SELECT a.ticker, min(a.date) AS first_changed, max(a.date) AS last_changed,
  count(*) AS changed_sessions, count(*) FILTER (b.ticker IS NULL) AS new_sessions
FROM later a LEFT JOIN earlier b ON b.ticker = a.ticker AND b.date = a.date
WHERE b.ticker IS NULL OR a.p IS DISTINCT FROM b.p OR a.volume IS DISTINCT FROM b.volume
GROUP BY a.ticker"""

# --- universe ------------------------------------------------------------------------------

SECTOR_HISTORY = """WITH newest AS (SELECT snapshot_date, max(pull_id) AS pull_id FROM index_constituents GROUP BY ALL),
snap AS (SELECT *, row_number() OVER (ORDER BY snapshot_date) AS n FROM newest),
listed AS (
  SELECT DISTINCT ON (n, ticker) n, ticker, gics_sector, gics_sub_industry
  FROM index_constituents JOIN snap USING (snapshot_date, pull_id) WHERE ticker IS NOT NULL
  ORDER BY n, ticker, gics_sector, gics_sub_industry
),
marked AS (
  SELECT a.*, b.n IS NULL AS begins FROM listed a
  LEFT JOIN listed b ON b.n = a.n - 1 AND b.ticker = a.ticker
    AND b.gics_sector = a.gics_sector AND b.gics_sub_industry = a.gics_sub_industry
),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY ticker ORDER BY n) AS run FROM marked)
SELECT r.ticker, r.gics_sector, r.gics_sub_industry,
  (SELECT snapshot_date FROM snap WHERE n = min(r.n)) AS start_date,
  (SELECT snapshot_date FROM snap WHERE n = max(r.n) + 1) AS end_date
FROM runs r GROUP BY r.ticker, r.run, r.gics_sector, r.gics_sub_industry"""

CANONICAL_SYMBOLS = f"""WITH raw AS (
  SELECT added_ticker AS raw FROM index_changes UNION SELECT removed_ticker FROM index_changes
  UNION SELECT ticker FROM index_constituents UNION SELECT ticker FROM fetch_requests
)
SELECT raw, {_clean('raw')} AS ticker, replace({_clean('raw')}, '.', '-') AS source_symbol
FROM raw WHERE raw IS NOT NULL"""

CHANGE_EVENTS = f"WITH {_MEMBERSHIP} SELECT ticker, date, kind FROM ev"

MEMBERSHIP_INTERVALS = f"WITH {_MEMBERSHIP} SELECT ticker, start_date, end_date, note FROM iv"

MEMBERS_ON = f"""WITH {_MEMBERSHIP}
SELECT DISTINCT ticker FROM iv WHERE {_COVERS.format(d="DATE '2024-06-28'")}"""

ACTIVE_SINCE = f"""WITH {_MEMBERSHIP}
SELECT DISTINCT ticker FROM iv WHERE end_date IS NULL OR end_date > DATE '2004-01-01'"""

UNIVERSE_SUMMARY = f"""WITH {_MEMBERSHIP}
SELECT 'index_constituents' AS dataset, count(*) AS rows, CAST(NULL AS DATE) AS first_date,
  CAST(NULL AS DATE) AS last_date, CAST(NULL AS VARCHAR) AS message
FROM index_constituents WHERE pull_id = (SELECT max(pull_id) FROM index_constituents)
UNION ALL
SELECT 'index_changes', count(*), min(date), max(date), NULL FROM lc
UNION ALL
SELECT 'index_membership', count(*), NULL, NULL,
  CAST(count(DISTINCT ticker) AS VARCHAR) || ' tickers, ' || CAST(count(note) AS VARCHAR) || ' uncertain intervals'
FROM iv"""

UNIVERSE_DAILY_COUNTS = f"""WITH {_MEMBERSHIP},
days AS (SELECT session_date AS date FROM sessions),
md AS (
  SELECT d.date, iv.ticker, max(CASE WHEN iv.note IS NOT NULL THEN 1 ELSE 0 END) AS u
  FROM days d JOIN iv ON {_COVERS.format(d='d.date')}
  GROUP BY d.date, iv.ticker
),
c AS (SELECT date, count(*) AS members, sum(u) AS uncertain FROM md GROUP BY date)
SELECT d.date, coalesce(c.members, 0) AS members, CAST(coalesce(c.uncertain, 0) AS BIGINT) AS uncertain
FROM days d LEFT JOIN c ON c.date = d.date"""

# --- loads ---------------------------------------------------------------------------------

_VENDOR = """req AS (SELECT DISTINCT ON (drop_id, ticker) drop_id, ticker, requested_symbol FROM fetch_requests),
kept AS (
  SELECT v.*, r.ticker FROM vendor_drop v JOIN req r ON r.drop_id = v.drop_id AND r.requested_symbol = v.symbol
  WHERE (v.open IS NOT NULL AND NOT (CAST(v.open AS VARCHAR) = 'nan')) OR (v.high IS NOT NULL AND NOT (CAST(v.high AS VARCHAR) = 'nan'))
     OR (v.low IS NOT NULL AND NOT (CAST(v.low AS VARCHAR) = 'nan')) OR (v.close IS NOT NULL AND NOT (CAST(v.close AS VARCHAR) = 'nan'))
),
flat AS (
  SELECT drop_id, ticker, symbol AS source_symbol, CAST(ts AS DATE) AS date,
    CASE WHEN (CAST(open AS VARCHAR) = 'nan') THEN NULL ELSE open END AS open,
    CASE WHEN (CAST(high AS VARCHAR) = 'nan') THEN NULL ELSE high END AS high,
    CASE WHEN (CAST(low AS VARCHAR) = 'nan') THEN NULL ELSE low END AS low,
    CASE WHEN (CAST(close AS VARCHAR) = 'nan') THEN NULL ELSE close END AS close,
    CASE WHEN (CAST(adj_close AS VARCHAR) = 'nan') THEN NULL ELSE adj_close END AS adj_close,
    CAST(round_even(CASE WHEN (CAST(volume AS VARCHAR) = 'nan') THEN NULL ELSE volume END, 0) AS BIGINT) AS volume
  FROM kept
),
acts AS (
  SELECT drop_id, ticker, symbol AS source_symbol, CAST(ts AS DATE) AS date, 'dividend' AS action_type, dividends AS value
  FROM kept WHERE NOT (CAST(dividends AS VARCHAR) = 'nan') AND dividends > 0
  UNION ALL
  SELECT drop_id, ticker, symbol, CAST(ts AS DATE), 'split', stock_splits
  FROM kept WHERE NOT (CAST(stock_splits AS VARCHAR) = 'nan') AND stock_splits <> 0
),
miss AS (
  SELECT r.drop_id, r.ticker FROM req r
  WHERE NOT EXISTS (SELECT 1 FROM flat f WHERE f.drop_id = r.drop_id AND f.ticker = r.ticker)
)"""

FLATTEN_BARS = f"WITH {_VENDOR} SELECT * FROM flat"

EXTRACT_ACTIONS = f"WITH {_VENDOR} SELECT * FROM acts"

MISSING_TICKERS = f"""WITH {_VENDOR}
SELECT drop_id, ticker, 'no data returned (delisted or unknown symbol)' AS reason FROM miss"""

INGEST_OUTCOMES = f"""WITH {_VENDOR},
fb AS (SELECT drop_id, ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM flat GROUP BY ALL),
ab AS (SELECT drop_id, ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM acts GROUP BY ALL)
SELECT r.drop_id, 'prices' AS dataset, r.ticker,
  CASE WHEN fb.rows IS NULL THEN 'error' ELSE 'ok' END AS status,
  coalesce(fb.rows, 0) AS rows, fb.first_date, fb.last_date,
  CASE WHEN fb.rows IS NULL THEN 'no data returned (delisted or unknown symbol)' END AS message
FROM req r LEFT JOIN fb ON fb.drop_id = r.drop_id AND fb.ticker = r.ticker
UNION ALL
SELECT drop_id, 'corporate_actions', ticker, 'ok', rows, first_date, last_date, NULL FROM ab"""

DELIVERED_BARS = f"""WITH {_VENDOR},
asked AS (SELECT DISTINCT ON (drop_id, ticker) drop_id, ticker, fetch_start, fetch_end FROM fetch_requests)
SELECT DISTINCT ON (k.drop_id, k.ticker, CAST(k.ts AS DATE)) f.*
FROM kept k JOIN asked a ON a.drop_id = k.drop_id AND a.ticker = k.ticker
JOIN flat f ON f.drop_id = k.drop_id AND f.ticker = k.ticker AND f.date = CAST(k.ts AS DATE)
WHERE f.date >= a.fetch_start AND f.date < a.fetch_end
ORDER BY k.drop_id, k.ticker, CAST(k.ts AS DATE), k.ts DESC"""

LOADED_PRICES = f"""WITH {_VENDOR}
SELECT 'vendor' AS provider, '20260921T061534Z' AS pull_id, TIMESTAMPTZ '2026-09-21 06:15:34+00' AS pulled_at,
  ticker, source_symbol, date, open, high, low, close, adj_close, volume
FROM flat"""

_PLAN = """plan AS (
  SELECT w.ticker, coalesce(h.last_date - INTERVAL 7 DAY, DATE '2004-01-01')::DATE AS fetch_start
  FROM (SELECT DISTINCT ticker FROM fetch_requests) w
  LEFT JOIN (SELECT ticker, max(date) AS last_date FROM price_pulls GROUP BY ticker) h ON h.ticker = w.ticker
  WHERE h.last_date IS NULL OR h.last_date < DATE '2026-09-21'
)"""

PLAN_INCREMENTAL = f"WITH {_PLAN} SELECT * FROM plan"

FETCH_BATCHES = f"""WITH {_PLAN},
n AS (SELECT *, row_number() OVER (PARTITION BY fetch_start ORDER BY ticker) AS pos FROM plan)
SELECT fetch_start, CAST((pos - 1) // 100 AS INTEGER) AS batch_no, list_sort(list(ticker)) AS tickers
FROM n GROUP BY fetch_start, (pos - 1) // 100"""

SPLIT_REPULL = f"""WITH {_PLAN}, {_VENDOR}
SELECT a.ticker, DATE '2004-01-01' AS reload_start, min(a.date) AS first_split
FROM acts a JOIN plan p ON p.ticker = a.ticker
WHERE a.action_type = 'split' AND a.date >= p.fetch_start
GROUP BY a.ticker"""

LOADED_INCREMENT = f"""WITH {_PLAN}, {_VENDOR},
reload AS (
  SELECT DISTINCT a.ticker FROM acts a JOIN plan p ON p.ticker = a.ticker
  WHERE a.action_type = 'split' AND a.date >= p.fetch_start AND a.date < DATE '2026-09-21'
),
due AS (
  SELECT p.ticker, CASE WHEN r.ticker IS NULL THEN p.fetch_start ELSE least(p.fetch_start, DATE '2004-01-01') END AS since
  FROM plan p LEFT JOIN reload r ON r.ticker = p.ticker
)
SELECT DISTINCT ON (f.ticker, f.date)
  'vendor' AS provider, '20260921T061534Z' AS pull_id, TIMESTAMPTZ '2026-09-21 06:15:34+00' AS pulled_at,
  f.ticker, source_symbol, date, open, high, low, close, adj_close, volume
FROM flat f JOIN due d ON d.ticker = f.ticker
WHERE date >= since AND date < DATE '2026-09-21'
ORDER BY f.ticker, date, drop_id DESC"""

SYNC_LANDING_ZONE = """WITH l AS (SELECT DISTINCT ON (relative_path) relative_path, length FROM file_inventory WHERE side = 'local'),
r AS (SELECT DISTINCT ON (relative_path) relative_path, length FROM file_inventory WHERE side = 'remote')
SELECT l.relative_path, l.length,
  '/volumes/research/landing/raw/' || l.relative_path AS target_path,
  regexp_replace('/volumes/research/landing/raw/' || l.relative_path, '/[^/]*$', '') AS target_dir
FROM l LEFT JOIN r ON r.relative_path = l.relative_path
WHERE r.relative_path IS NULL OR r.length <> l.length"""

# --- research ------------------------------------------------------------------------------

CROSS_SECTIONAL_RANKS = f"""WITH {_ranked('mom_12_1', 21, None)}
SELECT ticker, date, signal, decile, pct_rank FROM ranked"""

DECILE_SPREAD = f"""WITH {_spreads('mom_12_1', 21, '2023-01-01')}
SELECT date, n_names, top_mean, bottom_mean, spread, missing_fwd FROM spreads"""

SPREAD_STATS = f"WITH {_spreads('mom_12_1', 21, '2023-01-01')} {_stats('spreads')}"

NEWEY_WEST_T = f"WITH {_spreads('mom_12_1', 21, '2023-01-01')}, {_newey_west('spreads', 20)} SELECT * FROM nw"

YEARLY_STABILITY = f"""WITH {_spreads('mom_12_1', 21, '2023-01-01')},
sy AS (SELECT *, CAST(year(date) AS INTEGER) AS year FROM spreads)
{_stats('sy', 'year')}"""

SECTOR_SPREAD = f"""WITH {_features('2023-01-01')},
{_MEMBERSHIP},
secs AS (
  SELECT ticker, min(gics_sector) AS gics_sector FROM index_constituents
  WHERE pull_id = (SELECT max(pull_id) FROM index_constituents) AND ticker IS NOT NULL
  GROUP BY ticker HAVING min(gics_sector) IS NOT NULL
),
xs AS (
  SELECT f.ticker, f.date, s.gics_sector, f.mom_12_1 AS signal, f.fwd_21 AS fwd FROM feat f
  JOIN secs s ON s.ticker = f.ticker
  WHERE f.mom_12_1 IS NOT NULL
    AND EXISTS (SELECT 1 FROM iv WHERE iv.ticker = f.ticker AND {_COVERS.format(d='f.date')})
),
xs2 AS (SELECT *, count(*) OVER (PARTITION BY gics_sector, date) AS n FROM xs),
ranked AS (
  SELECT *, ntile(10) OVER (PARTITION BY gics_sector, date ORDER BY signal, ticker) AS decile FROM xs2 WHERE n >= 10
),
sp AS (
  SELECT gics_sector, date,
    avg(CASE WHEN decile = 10 THEN fwd END) - avg(CASE WHEN decile = 1 THEN fwd END) AS spread
  FROM ranked GROUP BY gics_sector, date
)
{_stats('sp', 'gics_sector')}"""

WALK_FORWARD = f"""WITH {_spreads('mom_12_1', 21, '2023-01-01')},
v AS (
  SELECT s.date, s.spread, year(s.date) AS year, c.sid FROM spreads s LEFT JOIN cal c ON c.session_date = s.date
  WHERE s.spread IS NOT NULL
),
yrs AS (SELECT DISTINCT year FROM v),
fs AS (SELECT year(session_date) AS year, min(sid) AS first_sid FROM cal GROUP BY ALL),
tests AS (
  SELECT y.year AS test_year, fs.first_sid FROM yrs y LEFT JOIN fs ON fs.year = y.year
  WHERE y.year - 5 IN (SELECT year FROM yrs)
),
tr AS (
  SELECT t.test_year, count(*) AS n, avg(v.spread) AS m, avg(CASE WHEN v.spread > 0 THEN 1.0 ELSE 0.0 END) AS h
  FROM tests t JOIN v ON v.year BETWEEN t.test_year - 5 AND t.test_year - 1
   AND (t.first_sid IS NULL OR v.sid IS NULL OR v.sid < t.first_sid - 21)
  GROUP BY t.test_year
),
te AS (
  SELECT v.year AS test_year, count(*) AS n, avg(v.spread) AS m, avg(CASE WHEN v.spread > 0 THEN 1.0 ELSE 0.0 END) AS h
  FROM v WHERE v.year IN (SELECT test_year FROM tests) GROUP BY v.year
)
SELECT CAST(t.test_year AS INTEGER) AS test_year, coalesce(tr.n, 0) AS n_train, tr.m AS train_mean, tr.h AS train_hit,
  coalesce(te.n, 0) AS n_test, te.m AS test_mean, te.h AS test_hit
FROM tests t LEFT JOIN tr ON tr.test_year = t.test_year LEFT JOIN te ON te.test_year = t.test_year"""

COMBINED_SIGNAL = f"""WITH {_features('2023-01-01')},
{_MEMBERSHIP},
xs AS (
  SELECT f.ticker, f.date, f.mom_12_1, f.rev_5 FROM feat f
  WHERE f.mom_12_1 IS NOT NULL AND f.rev_5 IS NOT NULL
    AND EXISTS (SELECT 1 FROM iv WHERE iv.ticker = f.ticker AND {_COVERS.format(d='f.date')})
),
xs2 AS (SELECT *, count(*) OVER (PARTITION BY date) AS n FROM xs)
SELECT ticker, date,
  (0.5 * percent_rank() OVER (PARTITION BY date ORDER BY mom_12_1)
   + 0.5 * percent_rank() OVER (PARTITION BY date ORDER BY rev_5)) / 1.0 AS combined
FROM xs2 WHERE n >= 10"""

DOUBLE_SORT = f"""WITH {_features('2023-01-01')},
{_MEMBERSHIP},
xs AS (
  SELECT f.ticker, f.date, f.vol_20, f.mom_12_1 FROM feat f
  WHERE f.vol_20 IS NOT NULL AND f.mom_12_1 IS NOT NULL
    AND EXISTS (SELECT 1 FROM iv WHERE iv.ticker = f.ticker AND {_COVERS.format(d='f.date')})
),
xs2 AS (SELECT *, count(*) OVER (PARTITION BY date) AS n FROM xs),
a AS (SELECT *, ntile(5) OVER (PARTITION BY date ORDER BY vol_20, ticker) AS bucket_a FROM xs2 WHERE n >= 25)
SELECT ticker, date, CAST(bucket_a AS INTEGER) AS bucket_a,
  CAST(ntile(5) OVER (PARTITION BY date, bucket_a ORDER BY mom_12_1, ticker) AS INTEGER) AS bucket_b
FROM a"""

BENCHMARK_BUY_AND_HOLD = f"""WITH {_panel('2023-01-01')},
b AS (
  SELECT date, p, first_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0
  FROM panel WHERE ticker = 'XQBMK'
),
e AS (SELECT date, p / p0 AS equity FROM b WHERE p0 IS NOT NULL)
SELECT date, equity, equity / max(equity) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
FROM e"""

PORTFOLIO_RETURNS = f"""WITH {_spreads('mom_12_1', 21, '2023-01-01')},
d0 AS (SELECT min(date) AS d0 FROM spreads),
s0 AS (SELECT c.sid AS sid0 FROM cal c, d0 WHERE c.session_date = d0.d0),
rb AS (
  SELECT c.session_date AS date FROM cal c, s0
  WHERE c.sid >= s0.sid0 AND (c.sid - s0.sid0) % 21 = 0 AND c.session_date < DATE '2023-01-01'
    AND c.session_date IN (SELECT date FROM spreads)
),
rk AS (SELECT date, row_number() OVER (ORDER BY date) AS k FROM rb),
h AS (
  SELECT rk.k, r.date, r.ticker, r.fwd, 1.0 / count(*) OVER (PARTITION BY rk.k) AS w
  FROM ranked r JOIN rk ON rk.date = r.date WHERE r.decile = 10
),
t AS (
  SELECT coalesce(n.k, o.k) AS k, sum(abs(coalesce(n.w, 0) - coalesce(o.w, 0))) AS turnover
  FROM (SELECT k, ticker, w FROM h) n
  FULL OUTER JOIN (SELECT k + 1 AS k, ticker, w FROM h) o ON o.k = n.k AND o.ticker = n.ticker
  GROUP BY 1
),
g AS (SELECT k, count(*) AS n_names, avg(fwd) AS gross FROM h GROUP BY k),
bf AS (SELECT date, fwd_21 AS bench_ret FROM feat WHERE ticker = 'XQBMK'),
tb AS (
  SELECT rk.date, rk.k, g.n_names, g.gross, t.turnover, g.gross - 0.001 * t.turnover AS net, bf.bench_ret
  FROM rk JOIN g ON g.k = rk.k LEFT JOIN t ON t.k = rk.k LEFT JOIN bf ON bf.date = rk.date
)
SELECT date, n_names, gross, turnover, net,
  product(1 + coalesce(net, 0)) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity,
  bench_ret,
  product(1 + coalesce(bench_ret, 0)) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bench_equity
FROM tb"""

HOLDOUT_EVALUATION_MOMENTUM = f"""WITH {_spreads('mom_12_1', 21, None)},
hs AS (SELECT * FROM spreads WHERE date >= DATE '2023-01-01'),
stats AS ({_stats('hs')}),
{_newey_west('hs', 20)}
SELECT 'momentum' AS hypothesis, stats.*, nw.nw_t FROM stats, nw"""

# --- streams (their final results equal batch jobs) ---------------------------------------

STREAM_INGEST_STATUS = "SELECT dataset, status, count(*) AS entries FROM ingest_log GROUP BY dataset, status"

STREAM_DQ_ALERTS = """WITH r AS (
  SELECT provider, pull_id, source_file, ticker, date, unnest([
    CASE WHEN open IS NULL OR (CAST(open AS VARCHAR) = 'nan') OR high IS NULL OR (CAST(high AS VARCHAR) = 'nan') OR low IS NULL OR (CAST(low AS VARCHAR) = 'nan')
          OR close IS NULL OR (CAST(close AS VARCHAR) = 'nan') OR adj_close IS NULL OR (CAST(adj_close AS VARCHAR) = 'nan') THEN 'null_price' END,
    CASE WHEN coalesce(open <= 0, false) OR coalesce(high <= 0, false) OR coalesce(low <= 0, false)
          OR coalesce(close <= 0, false) OR coalesce(adj_close <= 0, false) THEN 'non_positive_price' END,
    CASE WHEN open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
          AND NOT (low <= least(open, close) AND least(open, close) <= greatest(open, close)
                   AND greatest(open, close) <= high) THEN 'ohlc_order' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END]) AS rule
  FROM price_pulls
)
SELECT * FROM r WHERE rule IS NOT NULL"""

# --- further jobs ----------------------------------------------------------------------------

ADJUSTED_HISTORY = f"""WITH {_FACTORS}
SELECT c.ticker, c.date,
  CASE WHEN (CAST(c.close AS VARCHAR) = 'nan') THEN NULL ELSE c.close END AS close,
  CASE WHEN (CAST(c.adj_close AS VARCHAR) = 'nan') THEN NULL ELSE c.adj_close END AS adj_close,
  f.div_factor, f.split_factor,
  CASE WHEN (CAST(c.close AS VARCHAR) = 'nan') THEN NULL ELSE c.close END * f.div_factor AS total_return_close,
  CASE WHEN (CAST(c.close AS VARCHAR) = 'nan') THEN NULL ELSE c.close END * f.split_factor AS as_traded_close
FROM cur c JOIN factors f ON f.ticker = c.ticker AND f.date = c.date"""

MEMBERSHIP_CHANGES_BY_YEAR = f"""WITH {_MEMBERSHIP},
e AS (SELECT year(date) AS year, count(*) FILTER (WHERE kind = 'add') AS additions,
        count(*) FILTER (WHERE kind = 'remove') AS removals FROM ev GROUP BY 1),
s AS (SELECT year(start_date) AS year, count(*) AS intervals_started FROM iv WHERE start_date IS NOT NULL GROUP BY 1),
en AS (SELECT year(end_date) AS year, count(*) AS intervals_ended FROM iv WHERE end_date IS NOT NULL GROUP BY 1),
u AS (SELECT year(coalesce(start_date, end_date)) AS year, count(*) AS uncertain_intervals FROM iv
      WHERE note IS NOT NULL AND coalesce(start_date, end_date) IS NOT NULL GROUP BY 1),
y AS (SELECT year FROM e UNION SELECT year FROM s UNION SELECT year FROM en UNION SELECT year FROM u)
SELECT CAST(y.year AS INTEGER) AS year, coalesce(additions, 0) AS additions, coalesce(removals, 0) AS removals,
  coalesce(intervals_started, 0) AS intervals_started, coalesce(intervals_ended, 0) AS intervals_ended,
  coalesce(uncertain_intervals, 0) AS uncertain_intervals
FROM y LEFT JOIN e USING (year) LEFT JOIN s USING (year) LEFT JOIN en USING (year) LEFT JOIN u USING (year)"""

TURNOVER_BY_DECILE = f"""WITH {_ranked('mom_12_1', 21, '2023-01-01')},
d AS (SELECT date, row_number() OVER (ORDER BY date) AS dn FROM (SELECT DISTINCT date FROM ranked)),
m AS (SELECT r.date, r.decile, r.ticker, d.dn FROM ranked r JOIN d USING (date)),
j AS (
  SELECT a.date, a.decile, count(*) AS n, count(b.ticker) AS held
  FROM m a LEFT JOIN m b ON b.dn = a.dn - 1 AND b.decile = a.decile AND b.ticker = a.ticker
  WHERE a.dn > 1 GROUP BY a.date, a.decile
)
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS n_dates, avg(1.0 - held / n) AS avg_turnover
FROM j GROUP BY decile"""

SECTOR_NEUTRAL_SPREAD = f"""WITH {_features('2023-01-01')},
{_MEMBERSHIP},
secs AS (
  SELECT ticker, min(gics_sector) AS gics_sector FROM index_constituents
  WHERE pull_id = (SELECT max(pull_id) FROM index_constituents) AND ticker IS NOT NULL
  GROUP BY ticker HAVING min(gics_sector) IS NOT NULL
),
xs AS (
  SELECT f.ticker, f.date, s.gics_sector, f.mom_12_1 AS raw, f.fwd_21 AS fwd FROM feat f
  JOIN secs s ON s.ticker = f.ticker
  WHERE f.mom_12_1 IS NOT NULL
    AND EXISTS (SELECT 1 FROM iv WHERE iv.ticker = f.ticker AND {_COVERS.format(d='f.date')})
),
xn AS (SELECT *, raw - avg(raw) OVER (PARTITION BY date, gics_sector) AS signal FROM xs),
xs2 AS (SELECT *, count(*) OVER (PARTITION BY date) AS n FROM xn),
ranked AS (SELECT *, ntile(10) OVER (PARTITION BY date ORDER BY signal, ticker) AS decile FROM xs2 WHERE n >= 10)
SELECT date, count(*) AS n_names,
  avg(CASE WHEN decile = 10 THEN fwd END) AS top_mean,
  avg(CASE WHEN decile = 1 THEN fwd END) AS bottom_mean,
  avg(CASE WHEN decile = 10 THEN fwd END) - avg(CASE WHEN decile = 1 THEN fwd END) AS spread,
  count(*) FILTER (WHERE fwd IS NULL) AS missing_fwd
FROM ranked GROUP BY date"""

RESTATEMENT_IMPACT = f"""WITH r AS ({PULL_RESTATEMENTS})
SELECT provider, ticker, count(*) AS restated_bars, min(date) AS first_date, max(date) AS last_date,
  max(abs(
    CASE WHEN NOT (CAST(close AS VARCHAR) = 'nan') AND close > 0 THEN close END
    / CASE WHEN NOT (CAST(prev_close AS VARCHAR) = 'nan') AND prev_close > 0 THEN prev_close END - 1)) AS max_close_change
FROM r GROUP BY provider, ticker"""

# --- providers and members over time --------------------------------------------------------

_USABLE = "({0} > 0 AND CAST({0} AS VARCHAR) NOT IN ('nan', 'NaN'))"

COMPARE_PROVIDERS = f"""WITH one AS (
  SELECT * FROM price_pulls QUALIFY row_number() OVER (
    PARTITION BY provider, ticker, date ORDER BY pull_id DESC, pulled_at DESC, source_file DESC) = 1
),
span AS (SELECT provider, ticker, min(date) AS lo, max(date) AS hi FROM one GROUP BY ALL),
pair AS (
  SELECT a.ticker, a.provider AS pa, b.provider AS pb, greatest(a.lo, b.lo) AS lo, least(a.hi, b.hi) AS hi
  FROM span a JOIN span b ON a.ticker = b.ticker AND a.provider < b.provider
),
day AS (
  SELECT p.pa, p.pb, p.ticker, p.lo, p.hi, d.date, x.date AS da, y.date AS db,
    CASE WHEN {_USABLE.format("x.close")} AND {_USABLE.format("y.close")} THEN abs(y.close / x.close - 1) END AS c,
    CASE WHEN {_USABLE.format("x.adj_close")} AND {_USABLE.format("y.adj_close")} THEN abs(y.adj_close / x.adj_close - 1) END AS j
  FROM pair p JOIN (SELECT DISTINCT ticker, date FROM one) d ON d.ticker = p.ticker
  LEFT JOIN one x ON x.ticker = p.ticker AND x.date = d.date AND x.provider = p.pa
  LEFT JOIN one y ON y.ticker = p.ticker AND y.date = d.date AND y.provider = p.pb
)
SELECT pa AS provider_a, pb AS provider_b, ticker,
  count(*) FILTER (da IS NOT NULL AND db IS NOT NULL) AS shared_days,
  count(*) FILTER (da IS NOT NULL AND db IS NULL AND date BETWEEN lo AND hi) AS only_a,
  count(*) FILTER (da IS NULL AND db IS NOT NULL AND date BETWEEN lo AND hi) AS only_b,
  count(*) FILTER (c > 0.001) AS close_diffs, count(*) FILTER (j > 0.001) AS adj_close_diffs, max(c) AS max_close_diff
FROM day GROUP BY pa, pb, ticker"""

MEMBER_PRICE_COVERAGE = f"""WITH {_MEMBERSHIP}, {_CUR},
days AS (
  SELECT session_date AS date FROM sessions
  WHERE session_date BETWEEN DATE '2004-01-01' AND (SELECT max(date) FROM price_pulls)
),
md AS (SELECT DISTINCT d.date, iv.ticker FROM days d JOIN iv ON {_COVERS.format(d='d.date')}),
per AS (
  SELECT year(md.date) AS year, md.ticker, count(*) AS days, count(cur.date) AS priced
  FROM md LEFT JOIN cur ON cur.ticker = md.ticker AND cur.date = md.date
    AND cur.close IS NOT NULL AND CAST(cur.close AS VARCHAR) <> 'nan'
  GROUP BY ALL
)
SELECT CAST(y.year AS INTEGER) AS year, count(ticker) AS members, count(*) FILTER (priced = 0) AS unpriced_members,
  CAST(coalesce(sum(days), 0) AS BIGINT) AS member_days, CAST(coalesce(sum(priced), 0) AS BIGINT) AS priced_days,
  1 - sum(priced) / sum(days) AS missing_share
FROM (SELECT DISTINCT year(date) AS year FROM days) y LEFT JOIN per ON per.year = y.year GROUP BY y.year"""

CLEAN_BARS = f"""WITH {_CAL}, silver AS ({SILVER_BARS}),
sound AS (
  SELECT * FROM silver WHERE date IN (SELECT session_date FROM cal)
    AND least(open, high, low, close, adj_close) > 0 AND coalesce(volume, 0) >= 0
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
    AND low <= least(open, close) AND greatest(open, close) <= high
),
moves AS (
  SELECT *, close / lag(close) OVER w - 1 AS a, close / lead(close) OVER w - 1 AS b FROM sound
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT * EXCLUDE (a, b) FROM moves WHERE NOT coalesce((a > 0.5 AND b > 0.5) OR (a < -0.5 AND b < -0.5), false)"""

RESOLVED_RENAMES = f"""WITH {_MEMBERSHIP},
suspect AS (SELECT ticker, start_date FROM iv WHERE note = '{_NOTE_RENAME}'),
ciks AS (SELECT {_clean('ticker')} AS ticker, cik FROM index_constituents WHERE trim(cik) <> ''),
old_names AS (SELECT {_clean('added_ticker')} AS ticker, {_plain('added_security')} AS name FROM lc),
new_names AS (
  SELECT {_clean('ticker')} AS ticker, {_plain('security')} AS name FROM index_constituents
  WHERE pull_id = (SELECT max(pull_id) FROM index_constituents)
),
found AS (
  SELECT a.ticker, b.ticker AS other FROM ciks a JOIN ciks b USING (cik)
  UNION
  SELECT a.ticker, b.ticker FROM old_names a JOIN new_names b USING (name)
)
SELECT s.ticker, any_value(s.start_date) AS start_date, count(c.ticker) AS candidates,
  CASE WHEN count(c.ticker) = 1 THEN min(c.ticker) END AS new_ticker,
  (SELECT max(date) FROM price_pulls p WHERE p.ticker = s.ticker) AS last_bar
FROM suspect s LEFT JOIN found f ON f.ticker = s.ticker LEFT JOIN curl c ON c.ticker = f.other
GROUP BY s.ticker"""

SURVIVORSHIP_RETURN_GAP = f"""WITH {_features('2023-01-01')}, {_MEMBERSHIP},
r AS (
  SELECT f.ticker, f.date, f.ret_1, c.session_date AS eve FROM feat f JOIN cal c ON c.sid = f.sid - 1 WHERE f.ret_1 IS NOT NULL
),
pit AS (
  SELECT date, avg(ret_1) AS m FROM r
  WHERE EXISTS (SELECT 1 FROM iv WHERE iv.ticker = r.ticker AND {_COVERS.format(d='r.eve')}) GROUP BY date
),
today AS (SELECT date, avg(ret_1) AS m FROM r WHERE ticker IN (SELECT ticker FROM curl) GROUP BY date)
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS sessions, product(1 + p.m) - 1 AS pit_return,
  product(1 + t.m) - 1 AS today_return, product(1 + t.m) - product(1 + p.m) AS gap
FROM pit p JOIN today t USING (date) GROUP BY 1"""

INDEX_CHANGE_EFFECT = f"""WITH {_features('2023-01-01')}, {_MEMBERSHIP},
happened AS (
  SELECT ticker, kind, (SELECT min(sid) FROM cal WHERE session_date >= e.date) AS sid
  FROM (SELECT DISTINCT * FROM ev) e WHERE date < DATE '2023-01-01'
),
abnormal AS (
  SELECT h.kind, f.sid - h.sid AS k, f.ret_1 - b.ret_1 AS x
  FROM happened h JOIN feat f ON f.ticker = h.ticker AND f.sid BETWEEN h.sid - 20 AND h.sid + 20
  JOIN feat b ON b.ticker = 'XQBMK' AND b.sid = f.sid
),
means AS (
  SELECT kind, k, count(x) AS n, avg(x) AS m,
    CASE WHEN count(x) > 1 AND stddev_samp(x) <> 0 THEN avg(x) / (stddev_samp(x) / sqrt(count(x))) END AS t
  FROM abnormal GROUP BY kind, k
),
asked AS (SELECT kind, k FROM (VALUES ('add'), ('remove')) kinds(kind), range(-20, 21) ks(k))
SELECT kind, CAST(k AS INTEGER) AS rel_session, coalesce(n, 0) AS events, m AS mean_abnormal, t AS t_stat,
  sum(coalesce(m, 0)) OVER (PARTITION BY kind ORDER BY k) AS cum_abnormal
FROM asked LEFT JOIN means USING (kind, k)"""
