"""DuckDB SQL stating what the queries return, used to test them.

Each statement reads the raw tables as views named after them and is
written as directly as possible from the definitions, with no blocking or
other execution tricks: row positions come from ``row_number``, windows
from plain frames and recurrences from recursive CTEs. Prices are compared
for the crossover label as decimals, as the library does.
"""

from __future__ import annotations

# Raw bars with NaN read as null, valid distinct versions, and the kept
# version per (series_id, ts).
CLEAN_BARS_CTE = """
raw AS (
  SELECT series_id, ts,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume_base) THEN NULL ELSE volume_base END AS volume_base,
    CASE WHEN isnan(volume_quote) THEN NULL ELSE volume_quote END AS volume_quote,
    source, ingested_at
  FROM price_bars
),
flagged AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'null_ts'
                 WHEN high < low THEN 'high_below_low'
                 WHEN volume_base < 0 THEN 'negative_volume' END AS reason
  FROM raw
),
versions AS (SELECT DISTINCT * EXCLUDE (reason) FROM flagged WHERE reason IS NULL),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY ingested_at DESC,
      close DESC NULLS LAST, volume_base DESC NULLS LAST, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, volume_quote DESC NULLS LAST,
      source DESC NULLS LAST) AS rn
    FROM versions) WHERE rn = 1
),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) AS t FROM clean
)"""

INGEST_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT series_id, ts, open, high, low, close, volume_base, volume_quote, source, ingested_at
FROM clean"""

QUARANTINE_BAD_BARS_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT DISTINCT series_id, ts, open, high, low, close, volume_base, volume_quote, source,
  ingested_at, reason
FROM flagged WHERE reason IS NOT NULL"""

BAR_CORRECTIONS_SQL = f"""WITH {CLEAN_BARS_CTE},
firsts AS (
  SELECT series_id, ts, count(*) OVER (PARTITION BY series_id, ts) AS n_versions,
    ingested_at, close,
    row_number() OVER (PARTITION BY series_id, ts ORDER BY ingested_at, close NULLS LAST) AS rn
  FROM versions)
SELECT f.series_id, f.ts, f.n_versions, f.ingested_at AS first_ingested_at,
  f.close AS first_close, c.ingested_at AS last_ingested_at, c.close AS last_close,
  c.close - f.close AS close_change
FROM firsts f JOIN clean c USING (series_id, ts)
WHERE f.rn = 1 AND f.n_versions >= 2"""

BAR_QUALITY_REPORT_SQL = f"""WITH {CLEAN_BARS_CTE},
r AS (SELECT series_id, count(*) AS raw_rows, count(*) FILTER (WHERE ts IS NULL) AS null_ts_rows,
        count(*) FILTER (WHERE reason IS NOT NULL) AS invalid_rows FROM flagged GROUP BY 1),
d AS (SELECT series_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw) GROUP BY 1),
v AS (SELECT series_id, ts, count(*) AS nv FROM versions GROUP BY 1, 2),
c AS (SELECT series_id, count(*) AS clean_bars,
        count(*) FILTER (WHERE close IS NULL) AS null_close_bars,
        count(*) FILTER (WHERE close = 0) AS zero_close_bars,
        min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY 1),
k AS (SELECT series_id, count(*) FILTER (WHERE nv >= 2) AS corrected_bars FROM v GROUP BY 1)
SELECT r.series_id, r.raw_rows, r.raw_rows - d.n_distinct AS repeat_rows, r.null_ts_rows,
  r.invalid_rows, coalesce(k.corrected_bars, 0) AS corrected_bars,
  coalesce(c.clean_bars, 0) AS clean_bars, coalesce(c.null_close_bars, 0) AS null_close_bars,
  coalesce(c.zero_close_bars, 0) AS zero_close_bars, c.first_ts, c.last_ts
FROM r JOIN d USING (series_id) LEFT JOIN c USING (series_id) LEFT JOIN k USING (series_id)"""

NULL_CHECK_SQL = """WITH raw AS (SELECT * FROM price_bars),
u AS (
  SELECT 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS null_count FROM raw
  UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL OR isnan(open)) FROM raw
  UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL OR isnan(high)) FROM raw
  UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL OR isnan(low)) FROM raw
  UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL OR isnan(close)) FROM raw
  UNION ALL SELECT 'volume_base', count(*) FILTER (WHERE volume_base IS NULL OR isnan(volume_base)) FROM raw
  UNION ALL SELECT 'volume_quote', count(*) FILTER (WHERE volume_quote IS NULL OR isnan(volume_quote)) FROM raw)
SELECT column_name, null_count, null_count > 0 AS any_null FROM u"""

PRICE_SERIES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT series_id, ts, close FROM clean ORDER BY series_id, ts"""

BAR_TABLE_SHAPE_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT series_id, count(*) AS n_rows, 6 AS n_columns FROM clean GROUP BY 1"""

LAST_BARS_PER_SERIES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT series_id, ts, open, high, low, close, volume_base, volume_quote FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM clean)
WHERE rn <= 5"""

FIRST_BARS_PER_SERIES_SQL = f"""WITH {CLEAN_BARS_CTE}
SELECT series_id, ts, open, high, low, close, volume_base, volume_quote FROM seq WHERE t <= 5"""

RESAMPLE_BARS_SQL = f"""WITH {CLEAN_BARS_CTE},
b AS (SELECT *, to_timestamp(floor(epoch(ts) / 3600) * 3600)::TIMESTAMP AS bucket FROM clean)
SELECT series_id, bucket AS ts,
  arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
  sum(volume_base) AS volume_base, sum(volume_quote) AS volume_quote, count(*) AS n_bars
FROM b GROUP BY series_id, bucket"""

BAR_GAP_REPORT_SQL = f"""WITH {CLEAN_BARS_CTE},
p AS (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS prev FROM clean)
SELECT p.series_id, p.prev AS gap_start, p.ts AS gap_end,
  CAST(floor(epoch_us(p.ts - p.prev) / 1000000) AS BIGINT) AS gap_seconds,
  CAST(floor(floor(epoch_us(p.ts - p.prev) / 1000000) / i.bar_seconds) - 1 AS BIGINT) AS missing_bars
FROM p JOIN instruments i USING (series_id)
WHERE p.prev IS NOT NULL AND epoch_us(p.ts - p.prev) > i.bar_seconds * 1000000"""

# Per-bar finite-frame indicators over clean bars.
WINDOWS_CTE = f"""{CLEAN_BARS_CTE},
w1 AS (
  SELECT series_id, ts, t, close, high, low,
    avg(close) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) AS mean_10,
    avg(close) OVER (PARTITION BY series_id ORDER BY t ROWS 59 PRECEDING) AS mean_60,
    sum(close::DECIMAL(25,16)) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) AS s10,
    count(close) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) AS c10,
    sum(close::DECIMAL(25,16)) OVER (PARTITION BY series_id ORDER BY t ROWS 59 PRECEDING) AS s60,
    count(close) OVER (PARTITION BY series_id ORDER BY t ROWS 59 PRECEDING) AS c60,
    lag(close, 1) OVER (PARTITION BY series_id ORDER BY t) AS lag_1,
    lag(close, 10) OVER (PARTITION BY series_id ORDER BY t) AS lag_10,
    lag(close, 9) OVER (PARTITION BY series_id ORDER BY t) AS lag_9,
    lag(close, 29) OVER (PARTITION BY series_id ORDER BY t) AS lag_29,
    lag(close, 30) OVER (PARTITION BY series_id ORDER BY t) AS lag_30,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) = 10
      THEN avg(close) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) END AS ma_10,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY t ROWS 29 PRECEDING) = 30
      THEN avg(close) OVER (PARTITION BY series_id ORDER BY t ROWS 29 PRECEDING) END AS ma_30,
    CASE WHEN count(close) OVER (PARTITION BY series_id ORDER BY t ROWS 199 PRECEDING) = 200
      THEN avg(close) OVER (PARTITION BY series_id ORDER BY t ROWS 199 PRECEDING) END AS ma_200,
    CASE WHEN count(low) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) = 10
      THEN min(low) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) END AS lowest_low_10,
    CASE WHEN count(high) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) = 10
      THEN max(high) OVER (PARTITION BY series_id ORDER BY t ROWS 9 PRECEDING) END AS highest_high_10,
    CASE WHEN count(low) OVER (PARTITION BY series_id ORDER BY t ROWS 29 PRECEDING) = 30
      THEN min(low) OVER (PARTITION BY series_id ORDER BY t ROWS 29 PRECEDING) END AS lowest_low_30,
    CASE WHEN count(high) OVER (PARTITION BY series_id ORDER BY t ROWS 29 PRECEDING) = 30
      THEN max(high) OVER (PARTITION BY series_id ORDER BY t ROWS 29 PRECEDING) END AS highest_high_30,
    CASE WHEN count(low) OVER (PARTITION BY series_id ORDER BY t ROWS 199 PRECEDING) = 200
      THEN min(low) OVER (PARTITION BY series_id ORDER BY t ROWS 199 PRECEDING) END AS lowest_low_200,
    CASE WHEN count(high) OVER (PARTITION BY series_id ORDER BY t ROWS 199 PRECEDING) = 200
      THEN max(high) OVER (PARTITION BY series_id ORDER BY t ROWS 199 PRECEDING) END AS highest_high_200,
    last_value(close IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY t
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM seq
),
w2 AS (
  SELECT *,
    CASE WHEN c10 > 0 AND c60 > 0 AND s10 * c60 > s60 * c10 THEN 1.0 ELSE 0.0 END AS signal,
    100 * (close - lowest_low_10) / nullif(highest_high_10 - lowest_low_10, 0) AS stoch_k_10,
    100 * (close - lowest_low_30) / nullif(highest_high_30 - lowest_low_30, 0) AS stoch_k_30,
    100 * (close - lowest_low_200) / nullif(highest_high_200 - lowest_low_200, 0) AS stoch_k_200,
    cf / nullif(lag(cf) OVER (PARTITION BY series_id ORDER BY t), 0) - 1 AS market_return
  FROM w1
),
w3 AS (
  SELECT *,
    CASE WHEN count(stoch_k_10) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) = 3
      THEN avg(stoch_k_10) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) END AS stoch_d_10,
    CASE WHEN count(stoch_k_30) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) = 3
      THEN avg(stoch_k_30) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) END AS stoch_d_30,
    CASE WHEN count(stoch_k_200) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) = 3
      THEN avg(stoch_k_200) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) END AS stoch_d_200,
    market_return * lag(signal) OVER (PARTITION BY series_id ORDER BY t) AS actual_return,
    lag(signal) OVER (PARTITION BY series_id ORDER BY t) AS previous_signal,
    lag(ts) OVER (PARTITION BY series_id ORDER BY t) AS previous_ts
  FROM w2
),
w4 AS (
  SELECT *,
    CASE WHEN market_return IS NOT NULL THEN sum(market_return) OVER (PARTITION BY series_id
      ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_market,
    CASE WHEN actual_return IS NOT NULL THEN sum(actual_return) OVER (PARTITION BY series_id
      ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_actual
  FROM w3
)"""

LABEL_CROSSOVER_SIGNALS_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, close, mean_10 AS short_mavg, mean_60 AS long_mavg, signal FROM w4"""

ROLLING_MEAN_PARTIAL_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, mean_10, mean_60 FROM w4"""

MOVING_AVERAGE_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, ma_10, ma_30, ma_200 FROM w4"""

LAG_DIFF_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, lag_1, close - lag_1 AS diff_1, lag_10, close - lag_10 AS diff_10 FROM w4"""

RATE_OF_CHANGE_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, 100 * (close - lag_9) / nullif(lag_9, 0) AS roc_10,
  100 * (close - lag_29) / nullif(lag_29, 0) AS roc_30 FROM w4"""

MOMENTUM_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, close - lag_10 AS mom_10, close - lag_30 AS mom_30 FROM w4"""

GAIN_LOSS_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, close - lag_1 AS delta,
  CASE WHEN close - lag_1 IS NOT NULL THEN greatest(close - lag_1, 0) END AS gain,
  CASE WHEN close - lag_1 IS NOT NULL THEN greatest(lag_1 - close, 0) END AS loss FROM w4"""

ROLLING_EXTREMES_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, lowest_low_10, highest_high_10, lowest_low_30, highest_high_30,
  lowest_low_200, highest_high_200 FROM w4"""

STOCHASTIC_K_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, stoch_k_10, stoch_k_30, stoch_k_200 FROM w4"""

STOCHASTIC_D_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, stoch_d_10, stoch_d_30, stoch_d_200 FROM w4"""

MARKET_RETURNS_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, close, market_return FROM w4"""

POSITION_RETURNS_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, market_return, signal, actual_return FROM w4"""

CUMULATIVE_RETURNS_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, market_return, cum_market FROM w4"""

CROSSOVER_BACKTEST_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, close, signal, market_return, actual_return, cum_actual FROM w4"""

SIGNAL_CHANGE_EVENTS_SQL = f"""WITH {WINDOWS_CTE}
SELECT series_id, ts, close, signal, previous_ts FROM w4
WHERE previous_signal IS NOT NULL AND signal <> previous_signal"""

# Scored predictions: latest scoring per key, on existing clean bars.
SCORED_CTE = f"""{WINDOWS_CTE},
preds AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, series_id, ts
      ORDER BY scored_at DESC, prediction DESC NULLS LAST, prob_buy DESC NULLS LAST,
      model_name DESC) AS rn
    FROM (SELECT DISTINCT * FROM model_predictions)) WHERE rn = 1
),
scored_all AS (
  SELECT p.run_id, p.series_id, p.ts, p.prediction, w.signal AS label, w.close
  FROM preds p JOIN w4 w USING (series_id, ts)
),
scored AS (SELECT * FROM scored_all WHERE prediction IS NOT NULL)"""

EVALUATE_PREDICTIONS_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, count(*) AS n_rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg((label - prediction) ^ 2) AS mse,
  coalesce(count(*) FILTER (WHERE label = 1 AND prediction = 1) / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0) AS buy_precision,
  coalesce(count(*) FILTER (WHERE label = 1 AND prediction = 1) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS buy_recall,
  coalesce(count(*) FILTER (WHERE label = 0 AND prediction = 0) / nullif(count(*) FILTER (WHERE prediction = 0), 0), 0) AS sell_precision,
  coalesce(count(*) FILTER (WHERE label = 0 AND prediction = 0) / nullif(count(*) FILTER (WHERE label = 0), 0), 0) AS sell_recall
FROM scored GROUP BY run_id"""

ACCURACY_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY run_id"""

MEAN_SQUARED_ERROR_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, avg((label - prediction) ^ 2) AS mse FROM scored GROUP BY run_id"""

ACCURACY_BY_SERIES_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, series_id, count(*) AS n_rows,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY run_id, series_id"""

CONFUSION_CTE = f"""{SCORED_CTE},
labelset AS (SELECT DISTINCT run_id, v FROM (
  SELECT run_id, label AS v FROM scored UNION ALL SELECT run_id, prediction FROM scored)),
counts AS (SELECT run_id, label AS actual, prediction AS predicted, count(*) AS n
  FROM scored GROUP BY ALL),
confusion AS (
  SELECT a.run_id, a.v AS actual, p.v AS predicted, coalesce(c.n, 0) AS n
  FROM labelset a JOIN labelset p USING (run_id)
  LEFT JOIN counts c ON c.run_id = a.run_id AND c.actual = a.v AND c.predicted = p.v)"""

CONFUSION_MATRIX_SQL = f"""WITH {CONFUSION_CTE}
SELECT run_id, actual, predicted, n FROM confusion"""

CLASSIFICATION_REPORT_SQL = f"""WITH {CONFUSION_CTE},
cls AS (
  SELECT run_id, actual AS cls, sum(n) AS support,
    sum(n) FILTER (WHERE actual = predicted) AS tp,
    (SELECT sum(n) FROM confusion c2 WHERE c2.run_id = c.run_id AND c2.predicted = c.actual) AS pred_n
  FROM confusion c GROUP BY run_id, actual),
m AS (
  SELECT *, coalesce(tp / nullif(pred_n, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall
  FROM cls),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT run_id, printf('%.1f', cls) AS row_name, precision, recall, f1, support FROM f
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM f GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support),
  sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
FROM f GROUP BY run_id"""

BACKTEST_CTE = f"""{SCORED_CTE},
b1 AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY run_id, series_id ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM scored_all),
b2 AS (
  SELECT *, cf / nullif(lag(cf) OVER (PARTITION BY run_id, series_id ORDER BY ts), 0) - 1 AS market_return,
    lag(label) OVER (PARTITION BY run_id, series_id ORDER BY ts) AS prev_label,
    lag(prediction) OVER (PARTITION BY run_id, series_id ORDER BY ts) AS prev_pred
  FROM b1),
b3 AS (SELECT *, market_return * prev_label AS actual_return, market_return * prev_pred AS strategy_return FROM b2),
bt AS (
  SELECT run_id, series_id, ts, close, label AS signal_actual, prediction AS signal_pred,
    market_return, actual_return, strategy_return,
    CASE WHEN actual_return IS NOT NULL THEN sum(actual_return) OVER (PARTITION BY run_id, series_id
      ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_actual,
    CASE WHEN strategy_return IS NOT NULL THEN sum(strategy_return) OVER (PARTITION BY run_id, series_id
      ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_strategy,
    prev_pred
  FROM b3)"""

PREDICTION_BACKTEST_SQL = f"""WITH {BACKTEST_CTE}
SELECT * EXCLUDE (prev_pred) FROM bt"""

STRATEGY_SUMMARY_PER_SERIES_SQL = f"""WITH {BACKTEST_CTE}
SELECT run_id, series_id, count(*) AS n_rows, coalesce(sum(market_return), 0) AS total_market,
  coalesce(sum(actual_return), 0) AS total_actual, coalesce(sum(strategy_return), 0) AS total_strategy,
  count(*) FILTER (WHERE prev_pred = 1.0) AS bars_in_market
FROM bt GROUP BY run_id, series_id"""

CUMULATIVE_RETURN_HISTOGRAM_SQL = f"""WITH {BACKTEST_CTE},
v AS (SELECT 'cum_actual' AS column_name, cum_actual AS value FROM bt WHERE cum_actual IS NOT NULL
      UNION ALL SELECT 'cum_strategy', cum_strategy FROM bt WHERE cum_strategy IS NOT NULL),
bnd AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
              CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
        FROM v GROUP BY 1),
g AS (SELECT column_name, lo, hi, (hi - lo) / 10 AS w, b AS bin FROM bnd, range(1, 11) r(b)),
c AS (SELECT v.column_name, 1 + (SELECT count(*) FROM range(1, 10) k(j) WHERE v.value >= bnd.lo + j * (bnd.hi - bnd.lo) / 10) AS bin,
        count(*) AS n FROM v JOIN bnd USING (column_name) GROUP BY ALL)
SELECT g.column_name, g.bin::INT AS bin, g.lo + (g.bin - 1) * g.w AS lower,
  CASE WHEN g.bin = 10 THEN g.hi ELSE g.lo + g.bin * g.w END AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)"""

TRADE_LEDGER_SQL = f"""WITH {WINDOWS_CTE},
numbered AS (
  SELECT *, sum(CASE WHEN signal = 1 AND previous_signal = 0 THEN 1 ELSE 0 END)
    OVER (PARTITION BY series_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS trade
  FROM w4),
entries AS (SELECT * FROM numbered WHERE signal = 1 AND previous_signal = 0),
held AS (
  SELECT series_id, trade, count(*) AS bars_held, sum(actual_return) AS gross,
    max(ts) FILTER (WHERE signal = 0) AS exit_ts, max(cf) FILTER (WHERE signal = 0) AS exit_close
  FROM numbered WHERE previous_signal = 1 GROUP BY ALL)
SELECT e.series_id, e.ts AS entry_ts, h.exit_ts, e.cf AS entry_close, h.exit_close,
  coalesce(h.bars_held, 0) AS bars_held, coalesce(h.gross, 0) AS gross_return,
  v.taker_fee_bps / 10000 * CASE WHEN h.exit_ts IS NULL THEN 1 ELSE 2 END AS fees,
  coalesce(h.gross, 0) - v.taker_fee_bps / 10000 * CASE WHEN h.exit_ts IS NULL THEN 1 ELSE 2 END AS net_return
FROM entries e LEFT JOIN held h USING (series_id, trade)
LEFT JOIN instruments i ON i.series_id = e.series_id LEFT JOIN venues v USING (venue_id)"""

PORTFOLIO_BACKTEST_SQL = f"""WITH {WINDOWS_CTE},
s AS (SELECT series_id, ts::DATE AS day, sum(market_return) AS m, coalesce(sum(actual_return), 0) AS r
      FROM w4 WHERE market_return IS NOT NULL GROUP BY ALL),
d AS (SELECT day, count(*) AS n_series, avg(m) AS market_return, avg(r) AS strategy_return FROM s GROUP BY day),
c AS (SELECT *, sum(market_return) OVER (ORDER BY day) AS cum_market, sum(strategy_return) OVER (ORDER BY day) AS cum_strategy FROM d)
SELECT *, greatest(0, max(cum_strategy) OVER (ORDER BY day)) - cum_strategy AS drawdown FROM c"""

STRATEGY_RISK_REPORT_SQL = f"""WITH {BACKTEST_CTE},
r AS (
  SELECT run_id, series_id, ts, 'market' AS strategy, market_return AS v FROM bt
  UNION ALL SELECT run_id, series_id, ts, 'label', actual_return FROM bt
  UNION ALL SELECT run_id, series_id, ts, 'model', strategy_return FROM bt),
c AS (SELECT *, sum(v) OVER (PARTITION BY run_id, series_id, strategy ORDER BY ts) AS s FROM r),
p AS (SELECT *, greatest(0, max(s) OVER (PARTITION BY run_id, series_id, strategy ORDER BY ts)) - s AS fall FROM c)
SELECT run_id, series_id, strategy, count(v) AS n_returns, avg(v) AS mean_return, stddev_samp(v) AS std_return,
  CASE WHEN min(v) <> max(v) THEN avg(v) / stddev_samp(v) END AS return_per_risk,
  count(*) FILTER (WHERE v > 0) / nullif(count(*) FILTER (WHERE v <> 0), 0) AS win_share,
  coalesce(max(fall), 0) AS max_drawdown
FROM p GROUP BY run_id, series_id, strategy"""

def _window_pair(short: int, long: int) -> str:
    """The crossover label of one pair of windows, per clean bar."""
    last = "OVER (PARTITION BY series_id ORDER BY t ROWS {} PRECEDING)"
    a, b = last.format(short - 1), last.format(long - 1)
    return f"""SELECT series_id, t, n, cf, {short} AS short_window, {long} AS long_window,
    CASE WHEN sum(price) {a} * count(price) {b} > sum(price) {b} * count(price) {a} THEN 1.0 ELSE 0.0 END AS signal
  FROM prices"""


TUNE_CROSSOVER_WINDOWS_SQL = f"""WITH {CLEAN_BARS_CTE},
prices AS (
  SELECT series_id, t, close::DECIMAL(25,16) AS price, count(*) OVER (PARTITION BY series_id) AS n,
    last_value(close IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY t
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
  FROM seq
),
labels AS ({" UNION ALL ".join(_window_pair(a, b) for a in (5, 10, 20, 30) for b in (60, 100, 200))}),
returns AS (
  SELECT *, t <= 4 * n // 5 AS tuning,
    cf / nullif(lag(cf) OVER pair, 0) - 1 AS market_return,
    (cf / nullif(lag(cf) OVER pair, 0) - 1) * lag(signal) OVER pair AS actual_return
  FROM labels WINDOW pair AS (PARTITION BY series_id, short_window, long_window ORDER BY t)
),
totals AS (
  SELECT series_id, short_window, long_window,
    coalesce(sum(actual_return) FILTER (WHERE tuning), 0) AS tuning_return,
    coalesce(sum(actual_return) FILTER (WHERE NOT tuning), 0) AS test_return,
    coalesce(sum(market_return) FILTER (WHERE NOT tuning), 0) AS holding_return
  FROM returns GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY series_id ORDER BY round(tuning_return, 9) DESC) AS rank,
  row_number() OVER (PARTITION BY series_id
    ORDER BY round(tuning_return, 9) DESC, short_window, long_window) = 1 AS is_best
FROM totals"""

FOLDS_CTE = """f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, model_name, criterion, max_depth, n_trees, fold
      ORDER BY finished_at DESC, score DESC NULLS LAST, n_test DESC) AS rn
    FROM (SELECT DISTINCT * FROM fold_scores)) WHERE rn = 1 AND score IS NOT NULL
)"""

FOLD_SCORE_SUMMARY_SQL = f"""WITH {FOLDS_CTE}
SELECT run_id, model_name, criterion, max_depth, n_trees, count(*) AS n_folds,
  avg(score) AS mean_score, stddev_pop(score) AS std_score
FROM f GROUP BY ALL"""

FOLD_SCORE_BOX_STATS_SQL = f"""WITH {FOLDS_CTE},
q AS (SELECT run_id, model_name, criterion, max_depth, n_trees,
        quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
        quantile_cont(score, 0.75) AS q3 FROM f GROUP BY ALL)
SELECT q.run_id, q.model_name, q.criterion, q.max_depth, q.n_trees, q1, median, q3,
  min(score) FILTER (WHERE score >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(score) FILTER (WHERE score <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE score < q1 - 1.5 * (q3 - q1) OR score > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN f ON q.run_id = f.run_id AND q.model_name = f.model_name
  AND q.criterion IS NOT DISTINCT FROM f.criterion AND q.max_depth IS NOT DISTINCT FROM f.max_depth
  AND q.n_trees IS NOT DISTINCT FROM f.n_trees
GROUP BY ALL"""

RANK_GRID_CANDIDATES_SQL = f"""WITH {FOLDS_CTE},
s AS (SELECT run_id, model_name, criterion, max_depth, n_trees, avg(score) AS mean_score,
        stddev_pop(score) AS std_score
      FROM f WHERE run_id IN (SELECT run_id FROM model_runs WHERE run_kind = 'grid') GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY run_id ORDER BY mean_score DESC) AS INT) AS rank FROM s)
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rank,
  CASE criterion WHEN 'gini' THEN 0 WHEN 'entropy' THEN 1 ELSE 2 END, max_depth NULLS LAST,
  n_trees NULLS LAST) = 1 AS is_best
FROM r"""

RANK_FEATURE_IMPORTANCES_SQL = """SELECT run_id, model_name, feature, importance,
  CAST(row_number() OVER (PARTITION BY run_id, model_name ORDER BY importance, feature) AS INT) AS position
FROM (SELECT DISTINCT * FROM feature_importances) WHERE importance IS NOT NULL"""

ORACLE_SQL: dict[str, str] = {
    "label_crossover_signals": LABEL_CROSSOVER_SIGNALS_SQL,
    "rolling_mean_partial": ROLLING_MEAN_PARTIAL_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "lag_diff": LAG_DIFF_SQL,
    "rate_of_change": RATE_OF_CHANGE_SQL,
    "momentum": MOMENTUM_SQL,
    "gain_loss": GAIN_LOSS_SQL,
    "rolling_extremes": ROLLING_EXTREMES_SQL,
    "stochastic_k": STOCHASTIC_K_SQL,
    "stochastic_d": STOCHASTIC_D_SQL,
    "market_returns": MARKET_RETURNS_SQL,
    "position_returns": POSITION_RETURNS_SQL,
    "cumulative_returns": CUMULATIVE_RETURNS_SQL,
    "crossover_backtest": CROSSOVER_BACKTEST_SQL,
    "signal_change_events": SIGNAL_CHANGE_EVENTS_SQL,
    "evaluate_predictions": EVALUATE_PREDICTIONS_SQL,
    "accuracy": ACCURACY_SQL,
    "mean_squared_error": MEAN_SQUARED_ERROR_SQL,
    "accuracy_by_series": ACCURACY_BY_SERIES_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "prediction_backtest": PREDICTION_BACKTEST_SQL,
    "strategy_summary_per_series": STRATEGY_SUMMARY_PER_SERIES_SQL,
    "cumulative_return_histogram": CUMULATIVE_RETURN_HISTOGRAM_SQL,
}
