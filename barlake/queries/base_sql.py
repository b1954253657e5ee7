"""Reference SQL (DuckDB dialect) shared by the queries' SQL statements.

The lake tables are visible as views under their own names. ``LAKE_CTES`` is
the common prefix: it parses the landed lines, judges every file and resolves
every requested ticker, in plain SQL written independently of the Spark code,
so tests can compare both.
"""

# Judged lines, parsed bars, file verdicts, ok bars with run ranges, resolved
# requests and the per-ticker report of every run.
LAKE_CTES = r"""
WITH raw_lines AS (
  SELECT DISTINCT 'stooq' AS provider, run_id, file_name, line_no, line FROM stooq_lines
  UNION ALL
  SELECT DISTINCT 'yahoo' AS provider, run_id, file_name, line_no, line FROM yahoo_lines
),
data_lines AS (
  SELECT *, string_split(line, ',') AS f,
         CASE provider WHEN 'stooq' THEN 6 ELSE 7 END AS k
  FROM raw_lines
  WHERE line <> ''
    AND line <> CASE provider WHEN 'stooq' THEN 'Date,Open,High,Low,Close,Volume'
                              ELSE 'Date,Open,High,Low,Close,Adj Close,Volume' END
),
judged AS (
  SELECT *,
    coalesce(len(f) = k
      AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(f[1] AS DATE) IS NOT NULL
      AND list_bool_and(list_transform(f[2:], lambda x: x = ''
            OR regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))), false) AS good
  FROM data_lines
),
bars AS (
  SELECT provider, run_id, file_name, regexp_replace(file_name, '\.csv$', '') AS symbol, line_no,
    CASE WHEN good THEN try_cast(f[1] AS DATE) END AS date,
    CASE WHEN good THEN try_cast(nullif(f[2], '') AS DOUBLE) END AS open,
    CASE WHEN good THEN try_cast(nullif(f[3], '') AS DOUBLE) END AS high,
    CASE WHEN good THEN try_cast(nullif(f[4], '') AS DOUBLE) END AS low,
    CASE WHEN good THEN try_cast(nullif(f[5], '') AS DOUBLE) END AS close,
    CASE WHEN good AND provider = 'yahoo' THEN try_cast(nullif(f[6], '') AS DOUBLE) END AS adj_close,
    CASE WHEN good THEN try_cast(nullif(f[k], '') AS DOUBLE) END AS volume,
    CASE WHEN NOT good THEN line END AS corrupt_line
  FROM judged
),
file_stats AS (
  SELECT provider, run_id, file_name, count(*) AS n_lines,
         count(corrupt_line) AS n_bad, min(corrupt_line) AS first_bad
  FROM bars GROUP BY provider, run_id, file_name
),
outcomes AS (
  SELECT f.provider, f.run_id, f.file_name, regexp_replace(f.file_name, '\.csv$', '') AS symbol,
    CASE WHEN coalesce(s.n_bad, 0) > 0 THEN 'error'
         WHEN coalesce(s.n_lines, 0) > 0 THEN 'ok' ELSE 'empty' END AS status,
    CASE WHEN coalesce(s.n_bad, 0) = 0 AND coalesce(s.n_lines, 0) > 0 THEN s.n_lines ELSE 0 END AS n_bars,
    CASE WHEN s.n_bad > 0 THEN s.first_bad END AS error,
    coalesce(s.n_bad, 0) AS n_bad_lines
  FROM (SELECT DISTINCT provider, run_id, file_name FROM landings) f
  LEFT JOIN file_stats s USING (provider, run_id, file_name)
),
good_bars AS (
  SELECT * FROM bars WHERE corrupt_line IS NULL
),
ok_bars AS (
  SELECT b.*, r.started_at, r.range_start, r.range_end,
    (b.date >= r.range_start AND CASE WHEN b.provider = 'stooq' THEN b.date <= r.range_end
                                      ELSE b.date < r.range_end END) AS in_range
  FROM good_bars b
  JOIN outcomes o USING (provider, run_id, file_name)
  JOIN runs r ON r.run_id = b.run_id
  WHERE o.status = 'ok'
),
in_range_bars AS (SELECT * FROM ok_bars WHERE in_range),
requested AS (
  SELECT DISTINCT t.run_id, t.ticker, r.provider, r.started_at, r.range_start, r.range_end
  FROM run_tickers t JOIN runs r ON r.run_id = t.run_id
  WHERE t.ticker IS NOT NULL
),
resolved AS (
  SELECT q.*,
    CASE WHEN q.provider = 'stooq' THEN coalesce(a.symbol, q.ticker) ELSE q.ticker END AS symbol,
    (q.provider = 'stooq' AND a.symbol IS NOT NULL) AS aliased
  FROM requested q
  LEFT JOIN stooq_aliases a ON q.provider = 'stooq' AND a.ticker = q.ticker
),
in_range_counts AS (
  SELECT provider, run_id, file_name, count(*) AS n FROM in_range_bars GROUP BY ALL
),
report_full AS (
  SELECT q.provider, q.run_id, q.ticker, q.symbol, q.started_at, q.range_start, q.range_end,
    q.symbol || '.csv' AS landed_file, o.status AS file_status,
    CASE WHEN o.status = 'error' THEN 'error'
         WHEN coalesce(c.n, 0) > 0 THEN 'ok' ELSE 'empty' END AS status,
    CASE WHEN o.status <> 'error' AND coalesce(c.n, 0) > 0 THEN c.n ELSE 0 END AS n_rows,
    CASE WHEN o.status <> 'error' AND coalesce(c.n, 0) > 0
         THEN q.ticker || CASE q.provider WHEN 'stooq' THEN '_historical.csv' ELSE '_historico.csv' END END AS file_name,
    CASE WHEN o.status = 'error' THEN o.error END AS error
  FROM resolved q
  LEFT JOIN outcomes o ON o.provider = q.provider AND o.run_id = q.run_id AND o.file_name = q.symbol || '.csv'
  LEFT JOIN in_range_counts c ON c.provider = q.provider AND c.run_id = q.run_id AND c.file_name = q.symbol || '.csv'
),
saved AS (
  SELECT rf.provider, rf.ticker, b.run_id, rf.started_at, b.line_no, b.date,
    CASE WHEN b.provider = 'yahoo' THEN b.open * (CASE WHEN b.close <> 0 THEN b.adj_close / b.close END) ELSE b.open END AS open,
    CASE WHEN b.provider = 'yahoo' THEN b.high * (CASE WHEN b.close <> 0 THEN b.adj_close / b.close END) ELSE b.high END AS high,
    CASE WHEN b.provider = 'yahoo' THEN b.low * (CASE WHEN b.close <> 0 THEN b.adj_close / b.close END) ELSE b.low END AS low,
    CASE WHEN b.provider = 'yahoo' THEN b.adj_close ELSE b.close END AS close,
    b.volume
  FROM report_full rf
  JOIN in_range_bars b ON b.provider = rf.provider AND b.run_id = rf.run_id AND b.file_name = rf.landed_file
  WHERE rf.status = 'ok'
),
last_ok AS (
  SELECT provider, ticker, arg_max(run_id, (started_at, run_id)) AS run_id
  FROM report_full WHERE status = 'ok' GROUP BY provider, ticker
),
final_store AS (
  SELECT s.* FROM saved s JOIN last_ok l USING (provider, ticker, run_id)
),
run_candidates AS (
  SELECT provider, symbol, date, run_id, started_at,
    arg_min((line_no, open, high, low, close, adj_close, volume), line_no) AS v
  FROM in_range_bars GROUP BY provider, symbol, date, run_id, started_at
),
merged AS (
  SELECT provider, symbol, date,
    arg_max((run_id, started_at, v), (started_at, run_id)) AS m
  FROM run_candidates GROUP BY provider, symbol, date
),
consolidated_raw AS (
  SELECT provider, symbol, date, m[1] AS run_id, m[2] AS started_at,
    m[3][2] AS open, m[3][3] AS high, m[3][4] AS low, m[3][5] AS close, m[3][6] AS adj_close, m[3][7] AS volume
  FROM merged
),
consolidated AS (
  SELECT provider, symbol, date, run_id,
    CASE WHEN provider = 'yahoo' THEN open * (CASE WHEN close <> 0 THEN adj_close / close END) ELSE open END AS open,
    CASE WHEN provider = 'yahoo' THEN high * (CASE WHEN close <> 0 THEN adj_close / close END) ELSE high END AS high,
    CASE WHEN provider = 'yahoo' THEN low * (CASE WHEN close <> 0 THEN adj_close / close END) ELSE low END AS low,
    CASE WHEN provider = 'yahoo' THEN adj_close ELSE close END AS close,
    volume
  FROM consolidated_raw
),
series_rows AS (
  SELECT ticker, date, count(DISTINCT (open, high, low, close, volume)) AS n_versions,
    any_value(open) AS open, any_value(high) AS high, any_value(low) AS low,
    any_value(close) AS close, any_value(volume) AS volume
  FROM final_store WHERE provider = 'yahoo' GROUP BY ticker, date
),
series AS (
  SELECT ticker, date, open, high, low, close, volume FROM series_rows
  WHERE n_versions = 1 AND close IS NOT NULL AND close > 0
),
returns AS (
  SELECT ticker, date, close,
    close / lag(close) OVER w - 1 AS ret,
    ln(close / lag(close) OVER w) AS log_ret
  FROM series WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
"""
