"""Independent SQL statements of what several jobs return, for DuckDB over the raw tables.

Each statement reads the landed tables under their own names and restates a
job's definition without sharing any code with it; the test suite runs both
and compares the rows.  Timestamps are compared in UTC.
"""

CLEAN_BARS_CTE = """
clean AS (
  SELECT DISTINCT ON (stock_symbol, trade_date)
         stock_symbol AS symbol, trade_date AS ts, open, high, low, close, volume
  FROM daily_bars
  WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
)"""

CLEAN_DAILY_BARS_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, ts, open, high, low, close, volume FROM clean
"""

BAR_RETURNS_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, ts, close,
       close / lag(close) OVER w - 1 AS ret,
       ln(close / lag(close) OVER w) AS log_ret
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY ts)
"""

TREND_FEATURES_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
)
SELECT symbol, ts,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
  CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
  CASE WHEN count(*) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200,
  close / CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS price_to_sma50,
  CASE WHEN count(ret) OVER w10 = 10 THEN avg(ret) OVER w10 END AS momentum10
FROM r
WINDOW w10 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
)
SELECT symbol, ts,
  CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS ret_std20,
  CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS price_std20
FROM r
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TRAILING_STOP_SQL = f"""
WITH {CLEAN_BARS_CTE}
SELECT symbol, ts, max(close) OVER w * 0.95 AS stop, close < max(close) OVER w * 0.95 AS forced_exit
FROM clean
WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REGIME_BAND_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
s AS (
  SELECT symbol, ts, ret, count(ret) OVER w AS n, avg(ret) OVER w AS m, stddev_samp(ret) OVER w AS sd
  FROM r
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts,
  CASE WHEN n < 252 OR ret IS NULL THEN 'Neutral'
       WHEN ret > m + sd THEN 'Bull'
       WHEN ret < m - sd THEN 'Bear'
       ELSE 'Neutral' END AS regime
FROM s
"""

NEXT_BAR_LABELS_SQL = f"""
WITH {CLEAN_BARS_CTE},
n AS (
  SELECT symbol, ts, lead(close) OVER (PARTITION BY symbol ORDER BY ts) / close - 1 AS next_ret FROM clean
)
SELECT symbol, ts, next_ret, CASE WHEN next_ret > 0 THEN 1 ELSE 0 END AS label
FROM n WHERE next_ret IS NOT NULL
"""

VAR_SHORTFALL_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
v AS (
  SELECT symbol, count(ret) AS n, quantile_cont(ret, 0.05) AS var FROM r WHERE ret IS NOT NULL GROUP BY symbol
)
SELECT v.symbol, v.n, v.var, avg(r.ret) AS es
FROM v JOIN r ON r.symbol = v.symbol AND r.ret <= v.var
GROUP BY v.symbol, v.n, v.var
"""

TRADE_STATS_SQL = """
SELECT a.account_id,
  coalesce(sum(t.profit), 0) AS total_profit,
  count(t.trade_id) AS num_trades,
  coalesce(count(t.trade_id) FILTER (WHERE t.profit > 0) / nullif(count(t.trade_id), 0), 0) AS win_rate,
  coalesce(count(t.trade_id) FILTER (WHERE t.profit > 0)
           / nullif(count(t.trade_id) FILTER (WHERE t.profit IS NOT NULL AND t.profit <> 0), 0), 0)
    AS closed_win_rate
FROM accounts a LEFT JOIN trades t ON t.account_id = a.account_id
GROUP BY a.account_id
"""

TRADE_PNL_SQL = """
WITH t AS (
  SELECT trade_id, account_id, symbol, ts, upper(trim(side)) AS side, quantity, price
  FROM trades WHERE upper(trim(side)) IN ('BUY', 'SELL')
),
p AS (
  SELECT *, lag(side) OVER w AS prev_side, lag(price) OVER w AS prev_price
  FROM t WINDOW w AS (PARTITION BY account_id, symbol ORDER BY ts, trade_id)
)
SELECT trade_id, account_id, symbol, ts, side,
  CASE WHEN prev_side IS NOT NULL AND prev_side <> side AND side = 'SELL' THEN (price - prev_price) * quantity
       WHEN prev_side IS NOT NULL AND prev_side <> side THEN (prev_price - price) * quantity
       ELSE 0.0 END AS pnl
FROM p
"""

VALID_LARGE_ORDERS_SQL = """
SELECT trade_id,
  coalesce(lower(side) IN ('buy', 'sell'), false) AS valid,
  coalesce(quantity * price > 1000, false) AS large
FROM trades
"""

POSITION_BREACHES_SQL = """
SELECT DISTINCT h.account_id, h.symbol, h.as_of, h.quantity, a.max_position_size AS limit_size
FROM holdings h JOIN accounts a ON a.account_id = h.account_id
WHERE abs(h.quantity) > a.max_position_size
"""

RESAMPLE_TICK_BARS_SQL = """
WITH t AS (
  SELECT DISTINCT ON (tick_id) * FROM ticks
),
u AS (
  SELECT * FROM t WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND size IS NOT NULL
)
SELECT symbol, venue, time_bucket(INTERVAL 1 HOUR, ts) AS ts,
  arg_min(price, (epoch_us(ts), tick_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (epoch_us(ts), tick_id)) AS close, sum(size) AS volume, count(*) AS trades
FROM u GROUP BY 1, 2, 3
"""

INGEST_EXCHANGE_CANDLES_SQL = """
WITH latest AS (
  SELECT symbol, venue, open_ms,
    arg_max(CASE WHEN isnan(open) THEN NULL ELSE open END, fetched_at) AS open,
    arg_max(CASE WHEN isnan(high) THEN NULL ELSE high END, fetched_at) AS high,
    arg_max(CASE WHEN isnan(low) THEN NULL ELSE low END, fetched_at) AS low,
    arg_max(CASE WHEN isnan(close) THEN NULL ELSE close END, fetched_at) AS close,
    arg_max(volume, fetched_at) AS volume,
    arg_max(fetched_at, fetched_at) AS f
  FROM candles GROUP BY symbol, venue, open_ms
)
SELECT symbol, venue, make_timestamptz(open_ms * 1000) AS ts, open, high, low, close, volume
FROM latest
WHERE close > 0 AND coalesce(open > 0, true) AND coalesce(high > 0, true) AND coalesce(low > 0, true)
  AND coalesce(high >= low, true) AND coalesce(high >= greatest(open, close), true) AND coalesce(low <= least(open, close), true)
  AND (volume IS NULL OR volume >= 0)
"""

FILL_POSITIONS_SQL = """
WITH f AS (
  SELECT account_id, symbol, strptime(event_time, '%Y-%m-%d %H:%M:%S%z') AS ts,
         CASE WHEN side = 'buy' THEN filled_quantity ELSE -filled_quantity END AS q,
         price, coalesce(trade_cost, 0) AS cost
  FROM order_events
  WHERE status = 'fill' AND side IN ('buy', 'sell') AND price IS NOT NULL AND filled_quantity IS NOT NULL
    AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S%z') IS NOT NULL
),
g AS (
  SELECT account_id, symbol, ts, sum(q) AS net_quantity, sum(-(q * price) - cost) AS cf
  FROM f GROUP BY account_id, symbol, ts
)
SELECT account_id, symbol, ts, net_quantity,
  sum(net_quantity) OVER w AS position, sum(cf) OVER w AS cash_flow
FROM g
WINDOW w AS (PARTITION BY account_id, symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LIQUIDITY_IMPACT_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, volume, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
p AS (
  SELECT symbol, avg(volume) AS adv, stddev_samp(ret) AS vol FROM r GROUP BY symbol
)
SELECT t.trade_id, t.symbol, p.adv, p.vol, 0.1 * p.vol * sqrt(t.quantity / p.adv) AS impact,
       t.quantity * (1 - 0.1 * p.vol * sqrt(t.quantity / p.adv)) AS adjusted_quantity
FROM trades t JOIN p ON p.symbol = t.symbol
WHERE p.adv IS NOT NULL AND p.vol IS NOT NULL
"""

POSITIONS_FROM_BALANCES_SQL = """
WITH b AS (
  SELECT account_id, venue, upper(trim(asset)) AS asset, total, as_of FROM balances WHERE total IS NOT NULL
),
cur AS (
  SELECT account_id, venue, asset, arg_max(total, as_of) AS total FROM b GROUP BY account_id, venue, asset
),
held AS (SELECT account_id, asset, sum(total) AS q FROM cur GROUP BY account_id, asset),
accts AS (SELECT DISTINCT account_id FROM balances),
pairs AS (SELECT DISTINCT symbol, split_part(symbol, '/', 1) AS asset FROM ticks)
SELECT a.account_id, p.symbol, coalesce(h.q, 0) AS quantity
FROM accts a CROSS JOIN pairs p LEFT JOIN held h ON h.account_id = a.account_id AND h.asset = p.asset
"""

CANDLE_BARS_CTE = """
latest AS (
  SELECT symbol, venue, open_ms,
    arg_max(CASE WHEN isnan(open) THEN NULL ELSE open END, fetched_at) AS open,
    arg_max(CASE WHEN isnan(high) THEN NULL ELSE high END, fetched_at) AS high,
    arg_max(CASE WHEN isnan(low) THEN NULL ELSE low END, fetched_at) AS low,
    arg_max(CASE WHEN isnan(close) THEN NULL ELSE close END, fetched_at) AS close,
    arg_max(volume, fetched_at) AS volume
  FROM candles GROUP BY symbol, venue, open_ms
),
hourly AS (
  SELECT symbol, venue, make_timestamptz(open_ms * 1000) AS ts, open, high, low, close, volume FROM latest
  WHERE close > 0 AND coalesce(open > 0, true) AND coalesce(high > 0, true) AND coalesce(low > 0, true)
    AND coalesce(high >= low, true) AND coalesce(high >= greatest(open, close), true) AND coalesce(low <= least(open, close), true)
    AND (volume IS NULL OR volume >= 0)
)"""

RANGE_VOLATILITY_SQL = f"""
WITH {CANDLE_BARS_CTE}
SELECT symbol, venue, ts, (max(close) OVER w - min(close) OVER w) / avg(close) OVER w AS range_vol
FROM hourly
WINDOW w AS (PARTITION BY symbol, venue ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

LATEST_BARS_SQL = f"""
WITH {CANDLE_BARS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, venue ORDER BY ts DESC) AS k FROM hourly
)
SELECT symbol, venue, max(ts) AS ts, arg_max(close, ts) AS close,
  list(close ORDER BY ts) FILTER (WHERE k <= 24) AS recent_closes,
  CAST(count(*) FILTER (WHERE k <= 100) AS INTEGER) AS bars_available
FROM ranked GROUP BY symbol, venue
"""

ALIGN_RETURNS_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, ts, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
grid AS (SELECT d.ts, s.symbol FROM (SELECT DISTINCT ts FROM r) d CROSS JOIN (SELECT DISTINCT symbol FROM r) s)
SELECT g.ts, g.symbol, r.ret FROM grid g LEFT JOIN r ON r.ts = g.ts AND r.symbol = g.symbol
"""

TIME_SPLITS_SQL = f"""
WITH {CLEAN_BARS_CTE},
l AS (
  SELECT symbol, ts FROM (
    SELECT symbol, ts, lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS nxt FROM clean) WHERE nxt IS NOT NULL
),
n AS (
  SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS rn,
         count(*) OVER (PARTITION BY symbol) AS n FROM l
),
roles AS (
  SELECT symbol, ts, 'chrono' AS scheme, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS role FROM n
  UNION ALL
  SELECT symbol, ts, 'fold' || i AS scheme,
    CASE WHEN rn > n - (5 - i) * (n // 6) AND rn <= n - (4 - i) * (n // 6) THEN 'test'
         WHEN rn <= n - (5 - i) * (n // 6) THEN 'train' END AS role
  FROM n CROSS JOIN range(5) t(i)
)
SELECT * FROM roles WHERE role IS NOT NULL
"""

PRICE_ABOVE_SMA_FILLS_SQL = f"""
WITH {CLEAN_BARS_CTE},
s AS (
  SELECT *, CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma,
         lead(ts) OVER w AS fill_ts, lead(open) OVER w AS next_open
  FROM clean
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
v AS (
  SELECT *, CASE WHEN close > sma THEN 1 WHEN close < sma THEN 0 END AS vote FROM s
),
st AS (
  SELECT *, coalesce(last_value(vote IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS state FROM v
),
ch AS (
  SELECT *, coalesce(lag(state) OVER (PARTITION BY symbol ORDER BY ts), 0) AS prev FROM st
)
SELECT symbol, ts AS signal_ts, fill_ts, CASE WHEN state = 1 THEN 'buy' ELSE 'sell' END AS side,
       next_open AS price, 0.001 * next_open AS commission
FROM ch WHERE state <> prev AND fill_ts IS NOT NULL
"""

PUMP_AND_DUMP_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, ts, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
t AS (
  SELECT symbol, upper(trim(side)) AS side, CAST(timezone('UTC', ts) AS DATE) AS day FROM trades
  WHERE upper(trim(side)) IN ('BUY', 'SELL')
),
c AS (
  SELECT r.symbol, r.ts, r.ret,
    (SELECT count(*) FROM t WHERE t.symbol = r.symbol AND t.side = 'SELL' AND t.day BETWEEN r.ts - 1 AND r.ts)
      AS n_sells,
    (SELECT count(*) FROM t WHERE t.symbol = r.symbol AND t.side = 'BUY' AND t.day BETWEEN r.ts AND r.ts + 1)
      AS n_buys
  FROM r WHERE abs(r.ret) > 0.1
)
SELECT * FROM c WHERE n_sells > 0 AND n_buys > 0
"""

VOLUME_SPIKE_BUYS_SQL = f"""
WITH {CLEAN_BARS_CTE},
s AS (
  SELECT symbol, ts, volume, count(volume) OVER w AS k, avg(volume) OVER w AS m, stddev_samp(volume) OVER w AS sd
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
spikes AS (SELECT symbol, ts, volume FROM s WHERE k = 20 AND volume > m + 2 * sd),
b AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day FROM trades WHERE upper(trim(side)) = 'BUY'
)
SELECT s.symbol, s.ts, s.volume, count(*) AS n_buys
FROM spikes s JOIN b ON b.symbol = s.symbol AND b.day BETWEEN s.ts AND s.ts + 5
GROUP BY s.symbol, s.ts, s.volume
"""

NEWS_POLARITY_SQL = f"""
WITH {CLEAN_BARS_CTE},
valid AS (SELECT * FROM news WHERE try(json(payload)) IS NOT NULL),
arts AS (
  SELECT v.symbol, a.value ->> 'title' AS title, a.value ->> 'description' AS description
  FROM valid v, json_each(v.payload -> 'articles') a
),
scored AS (
  SELECT symbol,
    regexp_extract_all(lower(coalesce(title, '')), '\\p{{L}}+') AS t,
    regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '\\p{{L}}+') AS f
  FROM arts
),
counted AS (
  SELECT symbol,
    len(list_filter(t, lambda x: x IN ('beats', 'raises', 'wins', 'expands', 'strong', 'stronger', 'steady'))) AS tp,
    len(list_filter(t, lambda x: x IN ('misses', 'cuts', 'delays', 'loses', 'weak', 'lower', 'cautious'))) AS tn,
    len(list_filter(f, lambda x: x IN ('beats', 'raises', 'wins', 'expands', 'strong', 'stronger', 'steady'))) AS fp,
    len(list_filter(f, lambda x: x IN ('misses', 'cuts', 'delays', 'loses', 'weak', 'lower', 'cautious'))) AS fn
  FROM scored
),
per AS (
  SELECT symbol, count(*) AS articles,
    avg(CASE WHEN tp + tn > 0 THEN (tp - tn) / (tp + tn) ELSE 0 END) AS title_polarity,
    avg(CASE WHEN fp + fn > 0 THEN (fp - fn) / (fp + fn) ELSE 0 END) AS full_polarity
  FROM counted GROUP BY symbol
)
SELECT s.symbol, coalesce(p.articles, 0) AS articles, coalesce(p.title_polarity, 0) AS title_polarity,
       coalesce(p.full_polarity, 0) AS full_polarity
FROM (SELECT DISTINCT symbol FROM clean) s LEFT JOIN per p ON p.symbol = s.symbol
"""

TRADE_REPORT_APPEND_SQL = """
SELECT trade_id, ts, symbol, upper(trim(side)) AS side, CAST(round_even(quantity, 0) AS BIGINT) AS quantity, price
FROM trades WHERE upper(trim(side)) IN ('BUY', 'SELL')
"""

EXIT_LEVELS_SQL = f"""
WITH {CLEAN_BARS_CTE},
t AS (
  SELECT trade_id, symbol, upper(trim(side)) AS side, price, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM trades WHERE upper(trim(side)) IN ('BUY', 'SELL')
),
l AS (
  SELECT *, CASE WHEN side = 'BUY' THEN price * 0.99 ELSE price * 1.01 END AS stop FROM t
),
lv AS (
  SELECT *, CASE WHEN side = 'BUY' THEN price + 2 * (price - stop) ELSE price - 2 * (stop - price) END AS take FROM l
)
SELECT lv.trade_id, lv.side, lv.stop, lv.take,
  CASE WHEN lv.side = 'BUY' THEN
    (SELECT min(c.ts) FROM clean c WHERE c.symbol = lv.symbol AND c.ts > lv.day
                                      AND (c.close <= lv.stop OR c.close >= lv.take)) END AS exit_ts
FROM lv
"""

VAR_SCALE_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, ts, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
last AS (SELECT symbol, arg_max(close, ts) AS lc FROM clean GROUP BY symbol),
h AS (SELECT DISTINCT account_id, symbol, quantity, as_of FROM holdings),
latest AS (
  SELECT h.* FROM h JOIN (SELECT account_id, max(as_of) AS m FROM h GROUP BY account_id) x
    ON x.account_id = h.account_id AND x.m = h.as_of
),
w AS (
  SELECT l.account_id, l.symbol, l.quantity,
         l.quantity * last.lc / sum(abs(l.quantity * last.lc)) OVER (PARTITION BY l.account_id) AS w
  FROM latest l LEFT JOIN last ON last.symbol = l.symbol
),
pr AS (
  SELECT w.account_id, r.ts, sum(coalesce(w.w, 0) * coalesce(r.ret, 0)) AS pr
  FROM w JOIN r ON r.symbol = w.symbol WHERE w.quantity <> 0 GROUP BY w.account_id, r.ts
),
v AS (SELECT account_id, quantile_cont(pr, 0.05) AS var FROM pr GROUP BY account_id)
SELECT w.account_id, w.symbol, v.var,
  CASE WHEN abs(v.var) > 0.02 THEN 0.02 / abs(v.var) ELSE 1.0 END AS factor,
  w.quantity * CASE WHEN abs(v.var) > 0.02 THEN 0.02 / abs(v.var) ELSE 1.0 END AS scaled_quantity
FROM w LEFT JOIN v ON v.account_id = w.account_id
"""

ADAPT_WEIGHTS_SQL = """
WITH RECURSIVE d AS (
  SELECT account_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE profit > 0) AS wins
  FROM trades GROUP BY 1, 2
),
c AS (
  SELECT account_id, day, sum(wins) OVER w / sum(n) OVER w AS win_rate,
         row_number() OVER (PARTITION BY account_id ORDER BY day) AS k
  FROM d WINDOW w AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
steps AS (
  SELECT account_id, day, k, win_rate,
    e / (e + s + p + a) AS w_ensemble, s / (e + s + p + a) AS w_sequence,
    p / (e + s + p + a) AS w_policy, a / (e + s + p + a) AS w_adaptive
  FROM (SELECT *, CASE WHEN win_rate < 0.5 THEN 0.3 * 0.9 ELSE 0.3 * 1.1 END AS e,
               CASE WHEN win_rate < 0.5 THEN 0.2 * 1.1 ELSE 0.2 * 0.9 END AS s,
               CASE WHEN win_rate < 0.5 THEN 0.2 * 1.1 ELSE 0.2 * 0.9 END AS p,
               CASE WHEN win_rate < 0.5 THEN 0.3 * 1.1 ELSE 0.3 * 0.9 END AS a
        FROM c WHERE k = 1) first
  UNION ALL
  SELECT c.account_id, c.day, c.k, c.win_rate,
    e / (e + s + p + a), s / (e + s + p + a), p / (e + s + p + a), a / (e + s + p + a)
  FROM (SELECT c.*, CASE WHEN c.win_rate < 0.5 THEN st.w_ensemble * 0.9 ELSE st.w_ensemble * 1.1 END AS e,
               CASE WHEN c.win_rate < 0.5 THEN st.w_sequence * 1.1 ELSE st.w_sequence * 0.9 END AS s,
               CASE WHEN c.win_rate < 0.5 THEN st.w_policy * 1.1 ELSE st.w_policy * 0.9 END AS p,
               CASE WHEN c.win_rate < 0.5 THEN st.w_adaptive * 1.1 ELSE st.w_adaptive * 0.9 END AS a
        FROM steps st JOIN c ON c.account_id = st.account_id AND c.k = st.k + 1) c
)
SELECT account_id, day, win_rate, w_ensemble, w_sequence, w_policy, w_adaptive FROM steps
"""

WHOLE_SHARE_LEDGER_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
    CASE WHEN count(*) OVER w20 = 20 AND count(*) OVER w50 = 50 AND avg(close) OVER w20 > avg(close) OVER w50
         THEN 1 ELSE -1 END AS signal
  FROM clean
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
led AS (
  SELECT symbol, ts, close, k, CAST(0 AS BIGINT) AS shares, 100000.0::DOUBLE AS cash FROM s WHERE k = 1
  UNION ALL
  SELECT s.symbol, s.ts, s.close, s.k,
    CASE WHEN s.signal = 1 AND led.shares = 0 THEN CAST(floor(led.cash / s.close) AS BIGINT)
         WHEN s.signal = -1 AND led.shares > 0 THEN 0 ELSE led.shares END,
    CASE WHEN s.signal = 1 AND led.shares = 0 THEN led.cash - floor(led.cash / s.close) * s.close
         WHEN s.signal = -1 AND led.shares > 0 THEN led.cash + led.shares * s.close ELSE led.cash END
  FROM led JOIN s ON s.symbol = led.symbol AND s.k = led.k + 1
)
SELECT symbol, ts, shares, cash, cash + shares * close AS total_value FROM led
"""

STOP_TAKE_POSITIONS_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
s AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
    CASE WHEN count(*) OVER w20 = 20 AND count(*) OVER w50 = 50 AND avg(close) OVER w20 > avg(close) OVER w50
         THEN 1 ELSE -1 END AS raw
  FROM clean
  WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
led AS (
  SELECT symbol, ts, close, k, raw * 0.1::DOUBLE AS position, false AS is_open, 0.0::DOUBLE AS entry,
         NULL::DOUBLE AS cost, NULL::DOUBLE AS total_cost, 0.0::DOUBLE AS running
  FROM s WHERE k = 1
  UNION ALL
  SELECT n.symbol, n.ts, n.close, n.k, n.position, n.is_open, n.entry,
         abs(n.position - n.prev) * n.close * 0.001,
         n.running + abs(n.position - n.prev) * n.close * 0.001,
         n.running + abs(n.position - n.prev) * n.close * 0.001
  FROM (
    SELECT s.symbol, s.ts, s.close, s.k, led.position AS prev, led.running,
      CASE WHEN NOT led.is_open THEN s.raw * 0.1::DOUBLE
           WHEN (s.close - led.entry) / led.entry <= -0.02 OR (s.close - led.entry) / led.entry >= 0.05 THEN 0.0::DOUBLE
           ELSE led.position END AS position,
      CASE WHEN NOT led.is_open THEN true
           WHEN (s.close - led.entry) / led.entry <= -0.02 OR (s.close - led.entry) / led.entry >= 0.05 THEN false
           ELSE true END AS is_open,
      CASE WHEN NOT led.is_open THEN s.close ELSE led.entry END AS entry
    FROM led JOIN s ON s.symbol = led.symbol AND s.k = led.k + 1) n
)
SELECT symbol, ts, position, cost, total_cost FROM led
"""

MA_CROSSOVER_BACKTEST_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
m AS (
  SELECT symbol, ts, close, row_number() OVER w AS rn,
    round(avg(close) OVER w20, 9) AS s, round(avg(close) OVER w50, 9) AS l
  FROM clean
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
         w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
st AS (SELECT *, CASE WHEN s > l AND rn > 20 THEN 1 ELSE 0 END AS state FROM m),
sg AS (
  SELECT *, CASE WHEN rn < 50 THEN 0
                 ELSE state - coalesce(lag(state) OVER (PARTITION BY symbol ORDER BY ts), state) END AS signal
  FROM st
),
seq AS (SELECT symbol, ts, close, signal, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k FROM sg),
led AS (
  SELECT symbol, k, close,
    CASE WHEN signal = 1 THEN 0.0 ELSE 10000.0 END::DOUBLE AS cash,
    CASE WHEN signal = 1 THEN 10000.0 / close ELSE 0.0 END::DOUBLE AS units,
    CASE WHEN signal = 1 THEN 1 ELSE 0 END AS trades
  FROM seq WHERE k = 1
  UNION ALL
  SELECT q.symbol, q.k, q.close,
    CASE WHEN q.signal = 1 AND led.units = 0 THEN 0.0
         WHEN q.signal = -1 AND led.units > 0 THEN led.units * q.close ELSE led.cash END,
    CASE WHEN q.signal = 1 AND led.units = 0 THEN led.cash / q.close
         WHEN q.signal = -1 AND led.units > 0 THEN 0.0 ELSE led.units END,
    led.trades + CASE WHEN (q.signal = 1 AND led.units = 0) OR (q.signal = -1 AND led.units > 0) THEN 1 ELSE 0 END
  FROM led JOIN seq q ON q.symbol = led.symbol AND q.k = led.k + 1
),
final AS (SELECT symbol, arg_max(cash + units * close, k) AS fb, arg_max(trades, k) AS n FROM led GROUP BY symbol)
SELECT symbol, fb AS final_balance, (fb / 10000.0 - 1) * 100 AS return_pct, CAST(n AS BIGINT) AS num_trades FROM final
"""

RSI_BACKTEST_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
d AS (
  SELECT symbol, ts, close,
    coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) AS delta
  FROM clean
),
g AS (
  SELECT symbol, ts, close, count(*) OVER w AS n,
    avg(greatest(delta, 0)) OVER w AS gain, avg(greatest(-delta, 0)) OVER w AS loss
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT *, CASE WHEN n < 14 THEN NULL WHEN loss = 0 AND gain > 0 THEN 100.0 WHEN loss = 0 THEN NULL
                 ELSE 100 - 100 / (1 + gain / loss) END AS rsi FROM g
),
seq AS (
  SELECT symbol, ts, close, CASE WHEN rsi > 70 THEN -1 WHEN rsi < 30 THEN 1 ELSE 0 END AS signal,
    row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k
  FROM r
),
led AS (
  SELECT symbol, k, close,
    CASE WHEN signal = 1 THEN 0.0 ELSE 10000.0 END::DOUBLE AS cash,
    CASE WHEN signal = 1 THEN 10000.0 / close ELSE 0.0 END::DOUBLE AS units,
    CASE WHEN signal = 1 THEN 1 ELSE 0 END AS trades
  FROM seq WHERE k = 1
  UNION ALL
  SELECT q.symbol, q.k, q.close,
    CASE WHEN q.signal = 1 AND led.units = 0 THEN 0.0
         WHEN q.signal = -1 AND led.units > 0 THEN led.units * q.close ELSE led.cash END,
    CASE WHEN q.signal = 1 AND led.units = 0 THEN led.cash / q.close
         WHEN q.signal = -1 AND led.units > 0 THEN 0.0 ELSE led.units END,
    led.trades + CASE WHEN (q.signal = 1 AND led.units = 0) OR (q.signal = -1 AND led.units > 0) THEN 1 ELSE 0 END
  FROM led JOIN seq q ON q.symbol = led.symbol AND q.k = led.k + 1
),
final AS (SELECT symbol, arg_max(cash + units * close, k) AS fb, arg_max(trades, k) AS n FROM led GROUP BY symbol)
SELECT symbol, fb AS final_balance, (fb / 10000.0 - 1) * 100 AS return_pct, CAST(n AS BIGINT) AS num_trades FROM final
"""

TRANSITION_TABLE_SQL = f"""
WITH RECURSIVE {CLEAN_BARS_CTE},
d AS (
  SELECT symbol, ts, close,
    coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY ts), 0) AS delta,
    lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS next_close
  FROM clean
),
g AS (
  SELECT *, count(*) OVER w AS n, avg(greatest(delta, 0)) OVER w AS gain, avg(greatest(-delta, 0)) OVER w AS loss
  FROM d WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
a AS (
  SELECT symbol, ts, close, next_close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
    CASE WHEN n < 14 OR (loss = 0 AND gain = 0) THEN 0
         WHEN loss = 0 THEN -1
         WHEN 100 - 100 / (1 + gain / loss) > 70 THEN -1
         WHEN 100 - 100 / (1 + gain / loss) < 30 THEN 1 ELSE 0 END AS signal
  FROM g
),
led AS (
  SELECT symbol, ts, close, next_close, k, signal,
    CASE WHEN signal = 1 THEN CAST(floor(10000.0 / close) AS BIGINT) ELSE 0 END AS shares,
    CASE WHEN signal = 1 THEN 10000.0 - floor(10000.0 / close) * close ELSE 10000.0 END::DOUBLE AS cash
  FROM a WHERE k = 1
  UNION ALL
  SELECT a.symbol, a.ts, a.close, a.next_close, a.k, a.signal,
    CASE WHEN a.signal = 1 AND led.shares = 0 THEN CAST(floor(led.cash / a.close) AS BIGINT)
         WHEN a.signal = -1 AND led.shares > 0 THEN 0 ELSE led.shares END,
    CASE WHEN a.signal = 1 AND led.shares = 0 THEN led.cash - floor(led.cash / a.close) * a.close
         WHEN a.signal = -1 AND led.shares > 0 THEN led.cash + led.shares * a.close ELSE led.cash END
  FROM led JOIN a ON a.symbol = led.symbol AND a.k = led.k + 1
)
SELECT symbol, ts, CAST(CASE WHEN signal = 1 THEN 1 WHEN signal = -1 THEN 2 ELSE 0 END AS INTEGER) AS action,
  shares, cash, (next_close / close - 1) * shares AS reward
FROM led WHERE next_close IS NOT NULL
"""

VOLUME_INDICATORS_SQL = f"""
WITH {CLEAN_BARS_CTE},
v AS (
  SELECT symbol, ts, close, coalesce(volume, 0)::DOUBLE AS vol, (high + low + close) / 3 AS tp,
    lag(close) OVER w AS pc, lag((high + low + close) / 3) OVER w AS ptp,
    row_number() OVER w AS rn
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
f AS (
  SELECT *,
    CASE WHEN pc IS NULL THEN vol WHEN close > pc THEN vol WHEN close < pc THEN -vol ELSE 0 END AS signed,
    CASE WHEN tp > ptp THEN tp * vol ELSE 0 END AS pos, CASE WHEN tp < ptp THEN tp * vol ELSE 0 END AS neg
  FROM v
),
s AS (
  SELECT symbol, ts, rn, sum(signed) OVER run AS obv, sum(pos) OVER w14 AS p, sum(neg) OVER w14 AS n
  FROM f WINDOW run AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                w14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, obv, CASE WHEN rn <= 14 THEN NULL WHEN p + n = 0 THEN 0.0 ELSE 100 * p / (p + n) END AS mfi FROM s
"""

ROLLING_BETA_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, ts, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
m AS (SELECT ts, avg(ret) AS market_ret FROM r GROUP BY ts),
j AS (
  SELECT r.symbol, r.ts, r.ret, m.market_ret,
    CASE WHEN r.ret IS NOT NULL AND m.market_ret IS NOT NULL THEN r.ret END AS x,
    CASE WHEN r.ret IS NOT NULL AND m.market_ret IS NOT NULL THEN m.market_ret END AS y
  FROM r JOIN m ON m.ts = r.ts
),
b AS (
  SELECT symbol, ts, market_ret, count(y) OVER w AS k, covar_samp(x, y) OVER w AS c, var_samp(y) OVER w AS v
  FROM j WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, market_ret, CASE WHEN k = 252 AND v <> 0 THEN c / v END AS beta FROM b
"""

COVARIANCE_MATRIX_SQL = f"""
WITH {CLEAN_BARS_CTE},
r AS (
  SELECT symbol, ts, close / lag(close) OVER (PARTITION BY symbol ORDER BY ts) - 1 AS ret FROM clean
),
syms AS (SELECT DISTINCT symbol FROM r),
p AS (
  SELECT x.symbol AS a, y.symbol AS b, x.ret AS ra, y.ret AS rb
  FROM r x JOIN r y ON x.ts = y.ts AND x.symbol <= y.symbol
  WHERE x.ret IS NOT NULL AND y.ret IS NOT NULL
),
s AS (
  SELECT a, b, count(*) AS n_obs, covar_samp(ra, rb) AS c, stddev_samp(ra) AS sa, stddev_samp(rb) AS sb
  FROM p GROUP BY a, b
),
mu AS (SELECT symbol, avg(ret) * 252 AS mu_a FROM r GROUP BY symbol)
SELECT s.a, s.b, s.n_obs, CASE WHEN s.n_obs >= 2 THEN s.c * 252 END AS cov,
  CASE WHEN s.n_obs >= 2 AND s.sa > 0 AND s.sb > 0 THEN s.c / (s.sa * s.sb) END AS corr, mu.mu_a
FROM s JOIN mu ON mu.symbol = s.a
"""

BOLLINGER_SQUEEZE_SQL = f"""
WITH {CLEAN_BARS_CTE},
s AS (
  SELECT symbol, ts, list_sort(list(close) OVER w5) AS win
  FROM clean WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
m AS (SELECT symbol, ts, win, CASE WHEN len(win) = 5 THEN list_reduce(win, lambda a, x: a + x) / 5 END AS middle FROM s),
b AS (
  SELECT symbol, ts, middle,
    sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(win, lambda x: (x - middle) * (x - middle))),
                     lambda a, x: a + x) / 5) AS sd
  FROM m
),
u AS (SELECT symbol, ts, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower FROM b),
w AS (SELECT *, (upper - lower) / middle AS width FROM u),
l AS (
  SELECT *, list(width) FILTER (WHERE width IS NOT NULL) OVER (PARTITION BY symbol ORDER BY ts
                                 ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS ws
  FROM w
)
SELECT symbol, ts, middle, upper, lower, width,
  CASE WHEN len(ws) = 252 AND width IS NOT NULL THEN
    (len(list_filter(ws, lambda x: x < width)) + (len(list_filter(ws, lambda x: x = width)) + 1) / 2.0) / 252 END
    AS squeeze_rank
FROM l
"""

DIRECTION_SEQUENCES_SQL = f"""
WITH {CLEAN_BARS_CTE},
w AS (
  SELECT symbol, ts, lead(close) OVER s / close - 1 AS next_ret,
         list([open, high, low, close, volume::DOUBLE]) OVER (s ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS seq
  FROM clean WINDOW s AS (PARTITION BY symbol ORDER BY ts)
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n, count(*) OVER (PARTITION BY symbol) AS total
  FROM w WHERE next_ret IS NOT NULL
)
SELECT symbol, ts, seq, CASE WHEN next_ret > 0 THEN 1 ELSE 0 END AS label,
       CASE WHEN n <= floor(total * 0.8) THEN 'train' ELSE 'test' END AS role
FROM r WHERE len(seq) = 10
"""
