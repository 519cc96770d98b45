"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each constant computes the same table as the job of the same name, over
views named after the input tables.  They are used to test the Spark jobs.
The category cleaning rule is written without look-around (DuckDB's regular
expressions have none): the capital that starts a word is matched and put
back, which gives the same text because two such matches cannot overlap.
"""

# Display name of a raw category path held in {col}.
CLEAN_CATEGORY_EXPR = (
    "regexp_replace(replace(replace(regexp_replace("
    "string_split(regexp_replace({col}, '\\|+$', ''), '|')[-1], "
    "'([A-Z])([A-Z][a-z])', '\\1 \\2', 'g'), '&', ' & '), ',', ', '), "
    "'([a-z])([A-Z])', '\\1 \\2', 'g')"
)

SHARD_EXPR = "(('0x' || substr(md5('shard:' || CAST({col} AS VARCHAR)), 1, 8))::BIGINT % {n})"

CATEGORY_CLEAN_SQL = f"""
SELECT raw_category, {CLEAN_CATEGORY_EXPR.format(col='raw_category')} AS category
FROM (SELECT category AS raw_category FROM product_catalog
      UNION SELECT category FROM purchase_events) WHERE raw_category IS NOT NULL
"""

CATALOG_INDEX_SQL = f"""
SELECT category, count(*) AS group_size, count(DISTINCT product_id) AS distinct_products
FROM (SELECT product_id, {CLEAN_CATEGORY_EXPR.format(col='category')} AS category FROM product_catalog)
WHERE category IS NOT NULL AND category <> ''
GROUP BY category
"""

HOURLY_CATEGORY_COUNTS_SQL = f"""
WITH k AS (
  SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour_start,
         {CLEAN_CATEGORY_EXPR.format(col='category')} AS key
  FROM purchase_events
), c AS (
  SELECT hour_start, key, count(*) AS cnt FROM k WHERE key IS NOT NULL GROUP BY ALL
)
SELECT hour_start, key, cnt, cnt / sum(cnt) OVER (PARTITION BY hour_start) AS share FROM c
"""

LATE_EVENT_REPORT_SQL = """
SELECT to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour_start,
       count(*) AS n_rows,
       count(*) FILTER (WHERE (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 > 60) AS late_rows,
       max((epoch_us(ingest_time) - epoch_us(event_time)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE ingest_time < event_time) AS negative_rows
FROM purchase_events GROUP BY 1
"""

SHARD_BALANCE_SQL = f"""
WITH c AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, {SHARD_EXPR.format(col='event_id', n=10)} AS shard,
         count(*) AS n_rows
  FROM purchase_events GROUP BY ALL
)
SELECT day, CAST(shard AS INTEGER) AS shard, n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY day) AS share,
       n_rows / (sum(n_rows) OVER (PARTITION BY day) / 10) AS ratio
FROM c
"""

SHARD_RUNTIME_SQL = f"""
WITH s AS (
  SELECT {SHARD_EXPR.format(col='event_id', n=10)} AS shard, count(*) AS events,
         min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
  FROM purchase_events GROUP BY 1
)
SELECT CAST(shard AS INTEGER) AS shard, events, first_ingest, last_ingest,
       (epoch_us(last_ingest) - epoch_us(first_ingest)) // 1000 AS elapsed_ms,
       CASE WHEN (epoch_us(last_ingest) - epoch_us(first_ingest)) // 1000 > 0
            THEN events * 1000.0 / ((epoch_us(last_ingest) - epoch_us(first_ingest)) // 1000) END AS eps
FROM s
"""

EVENTS_DEDUP_SQL = """
SELECT event_id, event_time, ingest_time, product_id, product_name, category
FROM purchase_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
"""

EVENTS_VALIDATE_SQL = f"""
WITH ids AS (SELECT DISTINCT product_id FROM product_catalog WHERE product_id IS NOT NULL),
r AS (
  SELECT e.event_id, e.ingest_time, e.product_id, e.category,
         CASE WHEN e.product_id IS NULL THEN 'null_product'
              WHEN ids.product_id IS NULL THEN 'unknown_product'
              WHEN e.category IS NULL OR {CLEAN_CATEGORY_EXPR.format(col='e.category')} = '' THEN 'no_category'
         END AS reason
  FROM purchase_events e LEFT JOIN ids ON e.product_id = ids.product_id
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

EXACT_WINDOW_TOP_CATEGORIES_SQL = f"""
WITH k AS (
  SELECT epoch_us(event_time) AS us, {CLEAN_CATEGORY_EXPR.format(col='category')} AS key FROM purchase_events
), w AS (
  SELECT us - us % 5000000 - s * 5000000 AS start_us, key FROM k, (VALUES (0), (1)) t(s) WHERE key IS NOT NULL
), c AS (
  SELECT start_us, key, count(*) AS cnt FROM w GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY start_us ORDER BY cnt DESC, key DESC) AS rank FROM c
)
SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + 10000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, key, cnt
FROM r WHERE rank <= 3
"""

LATENCY_SUMMARY_SQL = """
WITH v AS (
  SELECT CAST(regexp_extract(file_path, 'latency-([0-9]+(\\.[0-9]+)?)\\.txt$', 1) AS DOUBLE) AS delay_ms,
         trim(line, ' \t\r\n') AS t
  FROM latency_lines
), n AS (
  SELECT delay_ms, CAST(t AS DOUBLE) AS x FROM v
  WHERE regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT 1000.0 / delay_ms AS rate, delay_ms, count(*) AS samples, avg(x) AS mean_ms,
       quantile_cont(x, 0.99) AS p99_ms
FROM n GROUP BY delay_ms ORDER BY rate
"""

_METRIC_LINES = """
WITH l AS (
  SELECT CAST(regexp_extract(file_path, 'metrics-([0-9]+)-cores\\.csv$', 1) AS INTEGER) AS cores,
         string_split(line, ',') AS f
  FROM throughput_lines
  WHERE trim(line, ' \t\r\n') <> '' AND line <> 'Core_ID,Events,EPS,time'
), t AS (
  SELECT cores, f[2] = 'FINISH' AS fin,
         TRY_CAST(f[1] AS INTEGER) AS core_id,
         TRY_CAST(f[2] AS BIGINT) AS events,
         TRY_CAST(f[3] AS DOUBLE) AS eps,
         TRY_CAST(CASE WHEN len(f) = 4 THEN f[4] END AS BIGINT) AS time_ms,
         CASE WHEN ends_with(f[3], 'ms') THEN TRY_CAST(f[3][1:-3] AS BIGINT) END AS duration_ms
  FROM l WHERE len(f) BETWEEN 3 AND 4
), finish AS (
  SELECT cores, duration_ms FROM t WHERE fin AND core_id IS NOT NULL AND duration_ms IS NOT NULL
), sample AS (
  SELECT cores, eps FROM t
  WHERE NOT fin AND core_id IS NOT NULL AND events IS NOT NULL AND eps IS NOT NULL AND time_ms IS NOT NULL
)
"""

RUNTIME_BY_PARALLELISM_SQL = _METRIC_LINES + """
SELECT cores, count(*) AS finish_lines, avg(duration_ms) / 1000 AS avg_runtime_s FROM finish GROUP BY cores
"""

WINDOW_CAPACITY_SQL = _METRIC_LINES + """
SELECT cores, count(*) AS samples,
       CAST(floor(avg(eps) * 10 * cores) AS BIGINT) AS mean_capacity,
       CAST(floor(max(eps) * 10 * cores) AS BIGINT) AS peak_capacity,
       CAST(floor(stddev_samp(eps) * 10 * sqrt(cores)) AS BIGINT) AS spread_capacity
FROM sample GROUP BY cores
"""

CATALOG_SCAN_SQL = "SELECT product_id, product_name, category FROM product_catalog"

CATALOG_CONFLICTS_SQL = f"""
WITH c AS (SELECT product_id, {CLEAN_CATEGORY_EXPR.format(col='category')} AS category FROM product_catalog)
SELECT product_id, list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
       count(*) AS n_rows
FROM c GROUP BY product_id
HAVING len(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) >= 2
"""

CATEGORY_MERGE_REPORT_SQL = f"""
WITH raw AS (
  SELECT category AS raw_category FROM product_catalog UNION SELECT category FROM purchase_events
), cleaned AS (
  SELECT raw_category, {CLEAN_CATEGORY_EXPR.format(col='raw_category')} AS category FROM raw
  WHERE raw_category IS NOT NULL
), merged AS (
  SELECT category, list_sort(list(raw_category)) AS raw_paths FROM cleaned GROUP BY category HAVING count(*) >= 2
), bought AS (
  SELECT {CLEAN_CATEGORY_EXPR.format(col='category')} AS category, count(*) AS purchases
  FROM purchase_events WHERE category IS NOT NULL GROUP BY 1
)
SELECT m.category, m.raw_paths, coalesce(b.purchases, 0) AS purchases
FROM merged m LEFT JOIN bought b ON m.category = b.category
"""

PURCHASES_WITH_CATALOG_SQL = f"""
WITH c AS (
  SELECT product_id, {CLEAN_CATEGORY_EXPR.format(col='category')} AS category FROM product_catalog
), one AS (
  SELECT product_id, min(category) AS catalog_category FROM c WHERE category IS NOT NULL
  GROUP BY product_id HAVING count(DISTINCT category) = 1
), e AS (
  SELECT event_id, ingest_time, product_id, {CLEAN_CATEGORY_EXPR.format(col='category')} AS event_category
  FROM purchase_events
)
SELECT e.event_id, e.ingest_time, e.product_id, e.event_category, one.catalog_category,
       CASE WHEN e.event_category IS NOT NULL AND one.catalog_category IS NOT NULL
            THEN e.event_category = one.catalog_category END AS agrees
FROM e LEFT JOIN one ON e.product_id = one.product_id
"""

SHARD_ASSIGN_SQL = f"""
SELECT event_id, ingest_time, CAST({SHARD_EXPR.format(col='event_id', n=10)} AS INTEGER) AS shard FROM purchase_events
"""

SLIDING_WINDOWS_SQL = """
WITH k AS (SELECT event_id, ingest_time, event_time, epoch_us(event_time) AS us FROM purchase_events)
SELECT event_id, ingest_time, event_time,
       make_timestamptz(us - us % 5000000 - s * 5000000) AS window_start,
       make_timestamptz(us - us % 5000000 - s * 5000000 + 10000000) AS window_end
FROM k, (VALUES (0), (1)) t(s)
"""

SKETCH_TOTAL_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS total
FROM purchase_events WHERE product_id IS NOT NULL GROUP BY 1
"""

LATENCY_LOG_SCAN_SQL = """
WITH v AS (
  SELECT file_path, line_no,
         CAST(regexp_extract(file_path, 'latency-([0-9]+(\\.[0-9]+)?)\\.txt$', 1) AS DOUBLE) AS delay_ms,
         trim(line, ' \t\r\n') AS t
  FROM latency_lines
)
SELECT file_path, line_no, delay_ms, 1000.0 / delay_ms AS rate, CAST(t AS DOUBLE) AS latency_ms FROM v
WHERE regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""

METRICS_LOG_SCAN_SQL = """
WITH l AS (
  SELECT file_path, line_no,
         CAST(regexp_extract(file_path, 'metrics-([0-9]+)-cores\\.csv$', 1) AS INTEGER) AS cores,
         string_split(line, ',') AS f
  FROM throughput_lines
  WHERE trim(line, ' \t\r\n') <> '' AND line <> 'Core_ID,Events,EPS,time'
)
SELECT file_path, line_no, cores, f[1] AS f1, f[2] AS f2, f[3] AS f3, CASE WHEN len(f) = 4 THEN f[4] END AS f4
FROM l WHERE len(f) BETWEEN 3 AND 4
"""

PARALLEL_SPEEDUP_SQL = _METRIC_LINES + """
, rt AS (SELECT cores, avg(duration_ms) / 1000 AS avg_runtime_s FROM finish GROUP BY cores)
SELECT cores, avg_runtime_s,
       CASE WHEN avg_runtime_s <> 0 THEN (SELECT avg_runtime_s FROM rt WHERE cores = 1) / avg_runtime_s END AS speedup,
       CASE WHEN avg_runtime_s <> 0 THEN (SELECT avg_runtime_s FROM rt WHERE cores = 1) / avg_runtime_s / cores END
         AS efficiency
FROM rt
"""

PARALLELISM_REPORT_SQL = _METRIC_LINES + """
, rt AS (SELECT cores, count(*) AS finish_lines, avg(duration_ms) / 1000 AS avg_runtime_s FROM finish GROUP BY cores),
cap AS (
  SELECT cores, count(*) AS samples,
         CAST(floor(avg(eps) * 10 * cores) AS BIGINT) AS mean_capacity,
         CAST(floor(max(eps) * 10 * cores) AS BIGINT) AS peak_capacity,
         CAST(floor(stddev_samp(eps) * 10 * sqrt(cores)) AS BIGINT) AS spread_capacity
  FROM sample GROUP BY cores
)
SELECT coalesce(rt.cores, cap.cores) AS cores, coalesce(finish_lines, 0) AS finish_lines, avg_runtime_s,
       coalesce(samples, 0) AS samples, mean_capacity, peak_capacity, spread_capacity
FROM rt FULL JOIN cap ON rt.cores = cap.cores
"""


# -- MurmurHash3 x86-32 in SQL -------------------------------------------------
# The hash of {key} with seed column _seed, for every row of {src}, is added as
# column _hash of the CTE named {out}.  32-bit products are taken in HUGEINT
# modulo 2^32; blocks are folded with list_reduce starting from the seed.

_M32 = "4294967296"
_MASK = "4294967295"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_MASK}"


def _mul(x: str, c: int) -> str:
    return f"CAST((CAST({x} AS HUGEINT) * {c}) % {_M32} AS BIGINT)"


def _scramble(k: str) -> str:
    # block constants c1 = 0xcc9e2d51, c2 = 0x1b873593
    return _mul(_rotl(_mul(k, 3432918353), 15), 461845907)


def _le32(hex_text: str, pos: str) -> str:
    parts = [f"(('0x' || substr({hex_text}, {pos} + {2 * j + 1}, 2))::BIGINT << {8 * j})" for j in range(4)]
    return "CAST(" + " | ".join(parts) + " AS BIGINT)"


# block step: h = rotl(h ^ scramble(k), 13) * 5 + 0xe6546b64
_BLOCK_STEP = "CAST((" + _rotl("xor(h, " + _scramble("k") + ")", 13) + ") * 5 + 3864292196 AS BIGINT) % " + _M32

MURMUR_CTE_TEMPLATE = f"""
_hx AS (
  SELECT *, hex(encode({{key}})) AS _hex, octet_length(encode({{key}})) AS _n FROM {{src}}
), _hb AS (
  SELECT *, list_reduce(list_prepend(CAST(_seed AS BIGINT),
              list_transform(range(0, _n // 4), lambda i: {_le32('_hex', 'i * 8')})),
              lambda h, k: {_BLOCK_STEP}) AS _h1
  FROM _hx
), _ht AS (
  SELECT *, CASE WHEN _n % 4 = 0 THEN _h1
                 ELSE xor(_h1, {_scramble(_le32("rpad(substr(_hex, (_n // 4) * 8 + 1), 8, '0')", '0'))}) END AS _h2
  FROM _hb
), _hf AS (
  SELECT *, {_mul("xor(xor(_h2, _n), xor(_h2, _n) >> 16)", 2246822507)} AS _h4 FROM _ht
), _hg AS (
  SELECT *, {_mul("xor(_h4, _h4 >> 13)", 3266489909)} AS _h5 FROM _hf
), {{out}} AS (
  SELECT * EXCLUDE (_hex, _n, _h1, _h2, _h4, _h5),
         CAST(CASE WHEN xor(_h5, _h5 >> 16) >= 2147483648 THEN xor(_h5, _h5 >> 16) - 4294967296
                   ELSE xor(_h5, _h5 >> 16) END AS INTEGER) AS _hash
  FROM _hg
)"""


def _key_cells(keys_sql: str, width: int, depth: int) -> str:
    """CTEs ending in ``key_cols(key, row, col)`` for the keys of ``keys_sql``."""
    src = f"_keys AS (SELECT DISTINCT key, s AS _seed FROM ({keys_sql}) k, range({depth}) r(s) WHERE key IS NOT NULL)"
    return (
        src + ", " + MURMUR_CTE_TEMPLATE.format(key="key", src="_keys", out="_hashed").strip()
        + f", key_cols AS (SELECT key, CAST(_seed AS INTEGER) AS row, CAST(((_hash % {width}) + {width}) % {width} AS INTEGER) AS col FROM _hashed)"
    )


_DAY = "CAST(timezone('UTC', event_time) AS DATE)"

SKETCH_BUCKETS_SQL = "WITH " + _key_cells(
    "SELECT product_id AS key FROM purchase_events UNION SELECT product_id FROM product_catalog", 10, 5
) + " SELECT key, row, col FROM key_cols"

_DAILY_PRODUCT_CELLS = "WITH " + _key_cells("SELECT DISTINCT product_id AS key FROM purchase_events", 10, 5) + f""",
counts AS (SELECT {_DAY} AS day, product_id AS key, count(*) AS n FROM purchase_events
           WHERE product_id IS NOT NULL GROUP BY ALL),
cells AS (SELECT day, row, col, sum(n) AS cnt FROM counts JOIN key_cols USING (key) GROUP BY ALL)
"""

SKETCH_BUILD_SQL = _DAILY_PRODUCT_CELLS + "SELECT day, row, col, CAST(cnt AS BIGINT) AS cnt FROM cells"

SKETCH_MERGE_SQL = _DAILY_PRODUCT_CELLS + "SELECT row, col, CAST(sum(cnt) AS BIGINT) AS cnt FROM cells GROUP BY ALL"

SKETCH_BUILD_1D_SQL = "WITH " + _key_cells(
    f"SELECT DISTINCT {CLEAN_CATEGORY_EXPR.format(col='category')} AS key FROM purchase_events", 100, 1
) + f""",
counts AS (SELECT {CLEAN_CATEGORY_EXPR.format(col='category')} AS key, count(*) AS n FROM purchase_events GROUP BY 1)
SELECT col, CAST(sum(n) AS BIGINT) AS cnt FROM counts JOIN key_cols USING (key) GROUP BY col
"""

SKETCH_ESTIMATE_SQL = "WITH " + _key_cells(
    "SELECT product_id AS key FROM purchase_events UNION SELECT product_id FROM product_catalog", 10, 5
) + """,
counts AS (SELECT product_id AS key, count(*) AS n FROM purchase_events WHERE product_id IS NOT NULL GROUP BY 1),
cells AS (SELECT row, col, sum(n) AS cnt FROM counts JOIN key_cols USING (key) GROUP BY ALL),
cat AS (SELECT DISTINCT product_id AS key FROM product_catalog WHERE product_id IS NOT NULL),
est AS (
  SELECT cat.key, min(coalesce(cells.cnt, 0)) AS estimate
  FROM cat JOIN key_cols USING (key) LEFT JOIN cells USING (row, col) GROUP BY cat.key
)
SELECT est.key, CAST(estimate AS BIGINT) AS estimate, CAST(coalesce(counts.n, 0) AS BIGINT) AS actual
FROM est LEFT JOIN counts USING (key)
"""

THRESHOLD_HEAVY_HITTERS_SQL = _DAILY_PRODUCT_CELLS + """,
day_keys AS (SELECT DISTINCT day, key FROM counts),
est AS (
  SELECT d.day, d.key, min(coalesce(c.cnt, 0)) AS estimate
  FROM day_keys d JOIN key_cols k USING (key) LEFT JOIN cells c ON c.day = d.day AND c.row = k.row AND c.col = k.col
  GROUP BY ALL
),
tot AS (SELECT day, sum(n) AS total FROM counts GROUP BY day)
SELECT est.day, key, CAST(estimate AS BIGINT) AS estimate, estimate / total AS share
FROM est JOIN tot USING (day) WHERE estimate >= 0.01 * total
"""


def _hot_keys_ctes(key_sql: str, width: int, depth: int, shards: int, k: int, size_s: int, slide_s: int,
                   groups_sql: str | None = None, time_col: str = "event_time",
                   order: str = "event_time, event_id, ingest_time") -> str:
    """CTEs of the sharded heavy-hitter method: ``_w`` (rows with their
    group ``g``), ``loc`` (local candidates), ``pooled`` and ``ranked``.
    By default ``g`` is the start (epoch microseconds) of each event-time
    window holding the row; ``groups_sql`` may give another ``_w``."""
    slide_us, n_win = slide_s * 1_000_000, size_s // slide_s
    rows = (
        f"_rows AS (SELECT event_id, event_time, ingest_time, category, {key_sql} AS key, "
        f"{SHARD_EXPR.format(col='event_id', n=shards)} AS shard, epoch_us({time_col}) AS us FROM purchase_events)"
    )
    windows = groups_sql or (
        f"_w AS (SELECT r.*, us - us % {slide_us} - j * {slide_us} AS g FROM _rows r, range({n_win}) t(j) "
        "WHERE key IS NOT NULL)"
    )
    return (
        "WITH " + rows + ", " + _key_cells("SELECT key FROM _rows", width, depth) + ", " + windows + f""",
_x AS (
  SELECT _w.*, kc.row, kc.col FROM _w JOIN key_cols kc USING (key)
), _rc AS (
  SELECT *, row_number() OVER (PARTITION BY g, shard, row, col ORDER BY {order}) AS rn
  FROM _x
), _pk AS (
  SELECT g, shard, key, row, max(rn) AS m FROM _rc GROUP BY ALL
), _best AS (
  SELECT g, shard, key, min(m) AS est FROM _pk GROUP BY ALL
), loc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY g, shard ORDER BY est DESC, key DESC) AS rank FROM _best
  ) WHERE rank <= {k}
), pooled AS (
  SELECT g, key, count(*) AS shards FROM loc GROUP BY ALL
), _cells AS (
  SELECT g, row, col, count(*) AS cnt FROM _x GROUP BY ALL
), _est AS (
  SELECT p.g, p.key, min(coalesce(c.cnt, 0)) AS estimate
  FROM pooled p JOIN key_cols kc ON p.key = kc.key
  LEFT JOIN _cells c ON c.g = p.g AND c.row = kc.row AND c.col = kc.col
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY g ORDER BY estimate DESC, key DESC) AS rank FROM _est
)
"""
    )


def _window_cols(size_s: int) -> str:
    return f"make_timestamptz(g) AS window_start, make_timestamptz(g + {size_s * 1_000_000}) AS window_end"


_CATEGORY_KEY = CLEAN_CATEGORY_EXPR.format(col="category")

LOCAL_CANDIDATES_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5) + f"""
SELECT {_window_cols(10)}, CAST(shard AS INTEGER) AS shard, CAST(rank AS INTEGER) AS rank, key,
       CAST(est AS BIGINT) AS estimate FROM loc
"""

CANDIDATE_UNION_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5) + f"""
SELECT {_window_cols(10)}, key, CAST(shards AS INTEGER) AS shards FROM pooled
"""

HEAVY_HITTERS_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5) + f"""
SELECT {_window_cols(10)}, CAST(rank AS INTEGER) AS rank, key, CAST(estimate AS BIGINT) AS estimate FROM ranked
"""

TOP_KEY_ALERT_SQL = _hot_keys_ctes(_CATEGORY_KEY, 100, 1, 16, 5, 10, 5) + f"""
SELECT {_window_cols(10)}, key, CAST(estimate AS BIGINT) AS estimate,
       'The most popular category is ' || key || ' with count ' || estimate || '.' AS message
FROM ranked WHERE rank = 1
"""

HOT_PRODUCTS_SQL = _hot_keys_ctes("product_id", 272, 5, 10, 2, 3600, 1800) + f"""
SELECT {_window_cols(3600)}, CAST(rank AS INTEGER) AS rank, key, CAST(estimate AS BIGINT) AS estimate FROM ranked
"""

TOP_CATEGORY_HISTORY_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5) + """
SELECT key, count(*) AS windows_listed, count(*) FILTER (WHERE rank = 1) AS windows_first,
       CAST(max(estimate) AS BIGINT) AS max_estimate, make_timestamptz(min(g)) AS first_seen
FROM ranked GROUP BY key
"""

HEAVY_HITTER_RECALL_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5) + f"""
, exact AS (SELECT g, key, count(*) AS cnt FROM _w GROUP BY ALL),
pos AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY cnt DESC) AS p FROM exact),
cut AS (SELECT g, min(cnt) FILTER (WHERE p <= 2) AS c FROM pos GROUP BY g),
truth AS (SELECT e.g, e.key, true AS t FROM exact e JOIN cut USING (g) WHERE e.cnt >= cut.c),
listed AS (
  SELECT r.g, r.key, r.estimate - coalesce(e.cnt, 0) AS over, true AS l
  FROM ranked r LEFT JOIN exact e ON e.g = r.g AND e.key = r.key
),
both_ AS (SELECT coalesce(truth.g, listed.g) AS g, t, l, over FROM truth FULL JOIN listed
          ON truth.g = listed.g AND truth.key = listed.key)
SELECT {_window_cols(10)},
       CAST(count(*) FILTER (WHERE t) AS INTEGER) AS true_keys,
       CAST(count(*) FILTER (WHERE t AND l) AS INTEGER) AS found,
       count(*) FILTER (WHERE t AND l) / count(*) FILTER (WHERE t) AS recall,
       CAST(max(over) AS BIGINT) AS max_over
FROM both_ GROUP BY g
"""

HOT_CATEGORIES_BY_DEPARTMENT_SQL = _hot_keys_ctes(
    _CATEGORY_KEY, 10, 5, 10, 2, 86400, 86400,
    groups_sql="_w AS (SELECT r.*, {'department': split_part(category, '|', 1), "
    "'day': CAST(timezone('UTC', event_time) AS DATE)} AS g FROM _rows r "
    "WHERE key IS NOT NULL AND category IS NOT NULL AND category <> '')",
) + """
SELECT g.department AS department, g.day AS day, CAST(rank AS INTEGER) AS rank, key,
       CAST(estimate AS BIGINT) AS estimate
FROM ranked
"""

CATALOG_LOAD_SQL = f"""
SELECT product_id, product_name, {CLEAN_CATEGORY_EXPR.format(col='category')} AS category FROM product_catalog
"""

_DOMAIN = f"""
_domain AS (
  SELECT DISTINCT {CLEAN_CATEGORY_EXPR.format(col='category')} AS category FROM product_catalog
  WHERE {CLEAN_CATEGORY_EXPR.format(col='category')} IS NOT NULL AND {CLEAN_CATEGORY_EXPR.format(col='category')} <> ''
)"""

WEIGHT_SETS_CHECK_SQL = f"""
WITH {_DOMAIN.strip()},
s AS (
  SELECT w.set_name, count(*) AS listed, sum(w.weight) AS total,
         count(*) FILTER (WHERE w.weight < 0) AS neg,
         count(*) FILTER (WHERE d.category IS NULL) AS unknown,
         count(DISTINCT d.category) AS covered
  FROM weight_sets w LEFT JOIN _domain d ON w.category = d.category GROUP BY w.set_name
), r AS (
  SELECT *, CASE WHEN neg > 0 THEN 'negative_weight'
                 WHEN unknown > 0 THEN 'unknown_category'
                 WHEN total > 1 + 1e-9 THEN 'sum_above_one'
                 WHEN covered = (SELECT count(*) FROM _domain) AND total < 1 - 1e-9 THEN 'sum_below_one' END AS reason
  FROM s
)
SELECT set_name, listed, CAST(total AS DOUBLE) AS total, reason IS NULL AS valid, reason FROM r
"""

WEIGHTS_RESOLVE_SQL = f"""
WITH {_DOMAIN.strip()},
w AS (SELECT category, CAST(weight AS DOUBLE) AS weight FROM weight_sets WHERE set_name = 'default'),
rest AS (
  SELECT (1 - coalesce((SELECT sum(weight) FROM w), 0))
         / nullif((SELECT count(*) FROM _domain) - (SELECT count(*) FROM w), 0) AS share
)
SELECT d.category, coalesce(w.weight, (SELECT share FROM rest)) AS weight, w.weight IS NOT NULL AS is_explicit
FROM _domain d LEFT JOIN w ON d.category = w.category
"""

METRICS_SPLIT_SQL = """
WITH l AS (
  SELECT file_path, line_no,
         CAST(regexp_extract(file_path, 'metrics-([0-9]+)-cores\\.csv$', 1) AS INTEGER) AS cores,
         string_split(line, ',') AS f
  FROM throughput_lines
  WHERE trim(line, ' \t\r\n') <> '' AND line <> 'Core_ID,Events,EPS,time'
), t AS (
  SELECT file_path, line_no, cores,
         CASE WHEN f[2] = 'FINISH' THEN 'finish' ELSE 'sample' END AS kind,
         TRY_CAST(f[1] AS INTEGER) AS core_id,
         CASE WHEN f[2] <> 'FINISH' THEN TRY_CAST(f[2] AS BIGINT) END AS events,
         CASE WHEN f[2] <> 'FINISH' THEN TRY_CAST(f[3] AS DOUBLE) END AS eps,
         CASE WHEN f[2] <> 'FINISH' AND len(f) = 4 THEN TRY_CAST(f[4] AS BIGINT) END AS time_ms,
         CASE WHEN f[2] = 'FINISH' AND ends_with(f[3], 'ms') THEN TRY_CAST(f[3][1:-3] AS BIGINT) END AS duration_ms
  FROM l WHERE len(f) BETWEEN 3 AND 4
)
SELECT * FROM t
WHERE core_id IS NOT NULL AND (CASE WHEN kind = 'finish' THEN duration_ms IS NOT NULL
                                    ELSE events IS NOT NULL AND eps IS NOT NULL AND time_ms IS NOT NULL END)
"""

THROUGHPUT_SERIES_SQL = """
SELECT file_path, line_no, core_id, time_ms / 1000 AS time_s, eps
FROM (""" + METRICS_SPLIT_SQL + """) WHERE kind = 'sample' AND cores = 17
ORDER BY file_path, time_s, line_no
"""

RUNNING_ESTIMATE_SQL = "WITH " + _key_cells("SELECT DISTINCT product_id AS key FROM purchase_events", 10, 5) + f""",
r AS (
  SELECT event_id, event_time, ingest_time, product_id AS key, {_DAY} AS day,
         row_number() OVER () AS _id
  FROM purchase_events WHERE product_id IS NOT NULL
), x AS (
  SELECT r.*, kc.row, kc.col FROM r JOIN key_cols kc USING (key)
), c AS (
  SELECT *, row_number() OVER (PARTITION BY day, row, col ORDER BY event_time, event_id, ingest_time, _id) AS rn FROM x
)
SELECT event_id, ingest_time, key, CAST(min(rn) AS BIGINT) AS estimate FROM c GROUP BY _id, event_id, ingest_time, key
"""

SKETCH_ERROR_REPORT_SQL = _DAILY_PRODUCT_CELLS + """,
est AS (
  SELECT c.day, c.key, c.n AS exact, min(cells.cnt) AS estimate
  FROM counts c JOIN key_cols k USING (key) JOIN cells ON cells.day = c.day AND cells.row = k.row AND cells.col = k.col
  GROUP BY ALL
), nd AS (SELECT day, sum(n) AS n_rows FROM counts GROUP BY day)
SELECT est.day, CAST(n_rows AS BIGINT) AS n_rows, count(*) AS keys, CAST(max(estimate - exact) AS BIGINT) AS max_over,
       avg(estimate - exact) AS mean_over, 2.718281828459045 / 10 * n_rows AS bound,
       avg(CASE WHEN estimate - exact <= 2.718281828459045 / 10 * n_rows THEN 1.0 ELSE 0.0 END) AS within_share
FROM est JOIN nd USING (day) GROUP BY est.day, n_rows
"""

THROUGHPUT_SAMPLES_SQL = f"""
WITH r AS (
  SELECT {SHARD_EXPR.format(col='event_id', n=10)} AS shard, epoch_us(ingest_time) // 1000 AS ms,
         row_number() OVER (PARTITION BY {SHARD_EXPR.format(col='event_id', n=10)}
                            ORDER BY ingest_time, event_id, event_time) AS n
  FROM purchase_events
), f AS (SELECT shard, min(ms) FILTER (WHERE n = 1) AS first_ms FROM r GROUP BY shard),
hits AS (
  SELECT r.shard, n, ms, coalesce(lag(ms) OVER (PARTITION BY r.shard ORDER BY n), f.first_ms) AS mark, f.first_ms
  FROM r JOIN f USING (shard) WHERE n % 100000 = 0
)
SELECT CAST(shard AS INTEGER) AS shard, n AS events, 100000 * 1000.0 / (ms - mark) AS eps, ms - first_ms AS time_ms
FROM hits WHERE ms - mark > 0
"""

# -- final results of the streaming jobs (processing time = ingest_time) --------

_STREAM = dict(time_col="ingest_time", order="ingest_time, event_id")

STREAM_HEAVY_HITTERS_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5, **_STREAM) + f"""
SELECT {_window_cols(10)}, CAST(rank AS INTEGER) AS rank, key, CAST(estimate AS BIGINT) AS estimate FROM ranked
"""

STREAM_TOP_KEY_ALERTS_SQL = _hot_keys_ctes(_CATEGORY_KEY, 100, 1, 16, 5, 10, 5, **_STREAM) + f"""
SELECT {_window_cols(10)}, key, CAST(estimate AS BIGINT) AS estimate,
       'The most popular category is ' || key || ' with count ' || estimate || '.' AS message
FROM ranked WHERE rank = 1
"""

STREAM_HOT_PRODUCTS_SQL = _hot_keys_ctes("product_id", 272, 5, 10, 2, 3600, 1800, **_STREAM) + f"""
SELECT {_window_cols(3600)}, CAST(rank AS INTEGER) AS rank, key, CAST(estimate AS BIGINT) AS estimate FROM ranked
"""

STREAM_WINDOW_COUNTS_SQL = f"""
WITH k AS (
  SELECT epoch_us(ingest_time) AS us, {CLEAN_CATEGORY_EXPR.format(col='category')} AS key FROM purchase_events
), w AS (
  SELECT us - us % 5000000 - s * 5000000 AS start_us, key FROM k, (VALUES (0), (1)) t(s) WHERE key IS NOT NULL
)
SELECT make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + 10000000) AS window_end,
       key, count(*) AS cnt
FROM w GROUP BY ALL
"""

STREAM_EVENTS_DEDUP_SQL = EVENTS_DEDUP_SQL

STREAM_VALIDATE_SQL = EVENTS_VALIDATE_SQL

PURCHASE_STREAM_SQL = "SELECT event_id, event_time, ingest_time, product_id, product_name, category FROM purchase_events"

STREAM_DAILY_SKETCH_UPSERT_SQL = "WITH " + _key_cells("SELECT DISTINCT product_id AS key FROM purchase_events", 10, 5) + """,
counts AS (SELECT CAST(timezone('UTC', ingest_time) AS DATE) AS day, product_id AS key, count(*) AS n
           FROM purchase_events WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT day, row, col, CAST(sum(n) AS BIGINT) AS cnt FROM counts JOIN key_cols USING (key) GROUP BY ALL
"""

STREAM_THROUGHPUT_SAMPLES_SQL = THROUGHPUT_SAMPLES_SQL.replace(
    "ORDER BY ingest_time, event_id, event_time", "ORDER BY ingest_time, event_id"
)

# -- further checks ----------------------------------------------------------------

LATENCY_QUARANTINE_SQL = """
WITH v AS (
  SELECT file_path, line_no, line,
         TRY_CAST(regexp_extract(file_path, 'latency-([0-9]+(\\.[0-9]+)?)\\.txt$', 1) AS DOUBLE) AS delay_ms,
         trim(line, ' \t\r\n') AS t
  FROM latency_lines
)
SELECT file_path, line_no, line,
       CASE WHEN delay_ms IS NULL OR delay_ms <= 0 THEN 'bad_file_name' ELSE 'not_a_number' END AS status
FROM v
WHERE t <> '' AND (delay_ms IS NULL OR delay_ms <= 0
                   OR NOT regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'))
"""

METRICS_LOG_QUARANTINE_SQL = """
WITH l AS (
  SELECT file_path, line_no, line, len(string_split(line, ',')) AS n,
         regexp_extract(file_path, 'metrics-([0-9]+)-cores\\.csv$', 1) AS cores
  FROM throughput_lines
  WHERE trim(line, ' \t\r\n') <> '' AND line <> 'Core_ID,Events,EPS,time'
)
SELECT file_path, line_no, line,
       CASE WHEN n < 3 OR n > 4 THEN 'wrong_field_count' ELSE 'bad_file_name' END AS status
FROM l WHERE n < 3 OR n > 4 OR cores = ''
"""

SKETCH_WIDTH_TUNING_SQL = "WITH " + _key_cells("SELECT DISTINCT product_id AS key FROM purchase_events", 1, 5).replace(
    ", key_cols AS (SELECT key, CAST(_seed AS INTEGER) AS row, CAST(((_hash % 1) + 1) % 1 AS INTEGER) AS col FROM _hashed)",
    "",
) + f""",
widths AS (SELECT unnest([16, 32, 64, 128, 256, 512, 1024, 2048, 4096]) AS width),
kc AS (SELECT key, CAST(_seed AS INTEGER) AS row, width, ((_hash % width) + width) % width AS col FROM _hashed, widths),
counts AS (SELECT {_DAY} AS day, product_id AS key, count(*) AS n FROM purchase_events
           WHERE product_id IS NOT NULL GROUP BY ALL),
cells AS (SELECT width, day, row, col, sum(n) AS cnt FROM counts JOIN kc USING (key) GROUP BY ALL),
est AS (
  SELECT c.width, c.day, k.key, k.n, min(c.cnt) AS estimate
  FROM counts k JOIN kc USING (key) JOIN cells c ON c.width = kc.width AND c.day = k.day AND c.row = kc.row AND c.col = kc.col
  GROUP BY ALL
), nd AS (SELECT day, sum(n) AS total FROM counts GROUP BY day),
worst AS (SELECT width, max((estimate - n) / total) AS worst FROM est JOIN nd USING (day) GROUP BY width),
first_ok AS (SELECT min(width) AS w FROM worst WHERE worst <= 0.01)
SELECT CAST(width AS INTEGER) AS width, worst, coalesce(width = (SELECT w FROM first_ok), false) AS chosen
FROM worst WHERE (SELECT w FROM first_ok) IS NULL OR width <= (SELECT w FROM first_ok)
"""

CANDIDATE_K_TUNING_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 10, 10, 5) + """
, exact AS (SELECT g, key, count(*) AS cnt FROM _w GROUP BY ALL),
truth AS (SELECT g, key FROM (SELECT *, row_number() OVER (PARTITION BY g ORDER BY cnt DESC, key DESC) AS p FROM exact)
          WHERE p = 1),
best_rank AS (SELECT g, key, min(rank) AS r FROM loc GROUP BY ALL),
per_window AS (SELECT coalesce(b.r, 11) AS r FROM truth t LEFT JOIN best_rank b ON b.g = t.g AND b.key = t.key),
ks AS (SELECT unnest(range(1, 11)) AS k),
missed AS (SELECT ks.k, count(pw.r) FILTER (WHERE pw.r > ks.k) AS missed FROM ks, per_window pw GROUP BY ks.k),
first_ok AS (SELECT min(k) AS f FROM missed WHERE missed = 0)
SELECT CAST(k AS INTEGER) AS k, CAST(missed AS BIGINT) AS missed, coalesce(k = (SELECT f FROM first_ok), false) AS chosen
FROM missed WHERE (SELECT f FROM first_ok) IS NULL OR k <= (SELECT f FROM first_ok)
"""

RESULT_SINK_SQL = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5) + f"""
SELECT {_window_cols(10)},
       list_transform(list_sort(list((estimate, key)), 'DESC'),
                      lambda s: {{'estimate': CAST(s[1] AS BIGINT), 'key': s[2]}}) AS hot_keys
FROM ranked GROUP BY g
"""

METRICS_LOG_SINK_SQL = f"""
WITH s AS ({THROUGHPUT_SAMPLES_SQL}),
span AS (
  SELECT CAST({SHARD_EXPR.format(col='event_id', n=10)} AS INTEGER) AS shard,
         (max(epoch_us(ingest_time)) // 1000) - (min(epoch_us(ingest_time)) // 1000) AS dur
  FROM purchase_events GROUP BY 1
)
SELECT 10 AS cores, shard AS core_id, 'sample' AS kind, printf('%d,%d,%.2f,%d', shard, events, eps, time_ms) AS line FROM s
UNION ALL
SELECT 10, shard, 'finish', printf('%d,FINISH,%dms', shard, dur) FROM span
"""

_STREAM_SUMMARY_CTES = _hot_keys_ctes(_CATEGORY_KEY, 10, 5, 10, 2, 10, 5, **_STREAM) + """
, _shard_cells AS (SELECT g, shard, row, col, count(*) AS cnt FROM _x GROUP BY ALL),
_groups AS (SELECT DISTINCT g, shard FROM _x),
_grid AS (SELECT g, shard, i FROM _groups, range(50) t(i)),
_counters AS (
  SELECT _grid.g, _grid.shard, list(coalesce(c.cnt, 0) ORDER BY _grid.i) AS counters
  FROM _grid LEFT JOIN _shard_cells c ON c.g = _grid.g AND c.shard = _grid.shard AND c.row * 10 + c.col = _grid.i
  GROUP BY ALL
), _cands AS (
  SELECT g, shard, list({'estimate': CAST(est AS BIGINT), 'key': key} ORDER BY rank) AS candidates FROM loc GROUP BY ALL
)
"""

STREAM_SHARD_SUMMARIES_SQL = _STREAM_SUMMARY_CTES + f"""
SELECT {_window_cols(10)}, CAST(shard AS INTEGER) AS shard, counters, candidates
FROM _counters JOIN _cands USING (g, shard)
"""

STREAM_WINDOW_MERGE_SQL = _STREAM_SUMMARY_CTES + f"""
, _wcells AS (SELECT g, row, col, count(*) AS cnt FROM _x GROUP BY ALL),
_wgrid AS (SELECT DISTINCT g FROM _x),
_wcounters AS (
  SELECT w.g, list(coalesce(c.cnt, 0) ORDER BY t.i) AS counters
  FROM _wgrid w CROSS JOIN range(50) t(i)
  LEFT JOIN _wcells c ON c.g = w.g AND c.row * 10 + c.col = t.i
  GROUP BY ALL
)
SELECT {_window_cols(10)}, counters, CAST(list_sum(counters[1:10]) AS BIGINT) AS total,
       (SELECT list_sort(list(DISTINCT p.key)) FROM pooled p WHERE p.g = _wcounters.g) AS keys
FROM _wcounters
"""

SAMPLE_MIX_CHECK_SQL = f"""
WITH wr AS ({WEIGHTS_RESOLVE_SQL}),
seen AS (
  SELECT {CLEAN_CATEGORY_EXPR.format(col='category')} AS category, count(*) AS observed FROM purchase_events
  WHERE {CLEAN_CATEGORY_EXPR.format(col='category')} IS NOT NULL AND {CLEAN_CATEGORY_EXPR.format(col='category')} <> ''
  GROUP BY 1
), both_ AS (
  SELECT CASE WHEN wr.weight IS NOT NULL THEN coalesce(wr.category, seen.category) END AS category,
         coalesce(wr.weight, 0.0) AS weight, coalesce(seen.observed, 0) AS observed
  FROM wr FULL JOIN seen ON wr.category = seen.category
), rows_ AS (SELECT category, weight, CAST(sum(observed) AS BIGINT) AS observed FROM both_ GROUP BY ALL),
n AS (SELECT sum(observed) AS n FROM rows_)
SELECT category, weight, observed, observed / (SELECT n FROM n) AS share,
       CASE WHEN weight > 0 AND weight < 1
            THEN (observed - (SELECT n FROM n) * weight) / sqrt((SELECT n FROM n) * weight * (1 - weight)) END AS z
FROM rows_
"""

# -- seeded draws (set 'default', seed 0) --------------------------------------------

_DRAWS = f"""
WITH wr AS ({WEIGHTS_RESOLVE_SQL}),
_cum AS (
  SELECT category, sum(weight) OVER (ORDER BY category ROWS UNBOUNDED PRECEDING) AS hi,
         row_number() OVER (ORDER BY category DESC) = 1 AS last_range
  FROM wr WHERE weight > 0
), _ranges AS (
  SELECT category, coalesce(lag(hi) OVER (ORDER BY category), 0.0) AS lo,
         CASE WHEN last_range THEN 1.0 ELSE hi END AS hi
  FROM _cum
), _ids AS (
  SELECT event_id, min(event_time) AS event_time, min(ingest_time) AS ingest_time FROM purchase_events GROUP BY event_id
), _u AS (
  SELECT *, ('0x' || substr(md5('category:0:' || CAST(event_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM _ids
), drawn AS (
  SELECT _u.event_id, _u.event_time, _u.ingest_time, r.category FROM _u JOIN _ranges r ON _u.u >= r.lo AND _u.u < r.hi
), _index AS (
  SELECT category, product_id, product_name,
         row_number() OVER (PARTITION BY category ORDER BY product_id NULLS FIRST, product_name NULLS FIRST) - 1 AS slot,
         count(*) OVER (PARTITION BY category) AS group_size
  FROM (SELECT product_id, product_name, {CLEAN_CATEGORY_EXPR.format(col='category')} AS category FROM product_catalog)
  WHERE category IS NOT NULL AND category <> ''
), products AS (
  SELECT d.*, i.product_id, i.product_name
  FROM drawn d JOIN (SELECT DISTINCT category, group_size FROM _index) g USING (category)
  JOIN _index i ON i.category = d.category
   AND i.slot = ('0x' || substr(md5('product:0:' || CAST(d.event_id AS VARCHAR)), 1, 8))::BIGINT % g.group_size
)
"""

SAMPLE_CATEGORIES_SQL = _DRAWS + "SELECT event_id, category FROM drawn"

SAMPLE_PRODUCTS_SQL = _DRAWS + "SELECT event_id, category, product_id, product_name FROM products"

PURCHASE_GENERATION_SQL = _DRAWS + (
    "SELECT event_id, event_time, ingest_time, product_id, product_name, category FROM products"
)

SKETCH_MERGE_TABLES_SQL = """
WITH per_row AS (
  SELECT run_id, r, coalesce(sum(cnt) FILTER (WHERE row = r), 0) AS total
  FROM stored_sketches, range(5) AS rows(r) GROUP BY run_id, r
), accepted AS (
  SELECT run_id FROM stored_sketches GROUP BY run_id
  HAVING bool_and(width = 10 AND depth = 5 AND hash_name = 'murmur3_x86_32'
                  AND row BETWEEN 0 AND 4 AND col BETWEEN 0 AND 9 AND cnt > 0)
  INTERSECT
  SELECT run_id FROM per_row GROUP BY run_id HAVING count(DISTINCT total) = 1
)
SELECT row, col, CAST(sum(cnt) AS BIGINT) AS cnt
FROM stored_sketches WHERE run_id IN (FROM accepted) GROUP BY row, col
"""

# A price is named if only digits with an optional decimal part remain of its text.
DAILY_CATEGORY_REPORT_SQL = f"""
WITH named AS (
  SELECT product_id, regexp_replace(discounted_price, '[₹,\\s]', '', 'g') AS digits FROM product_catalog
), prices AS (
  SELECT product_id, min(CAST(digits AS DOUBLE)) AS price FROM named
  WHERE regexp_full_match(digits, '[0-9]+([.][0-9]+)?')
  GROUP BY product_id HAVING count(DISTINCT CAST(digits AS DOUBLE)) = 1
), once AS (
  SELECT * FROM purchase_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time) = 1
), report AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, {CLEAN_CATEGORY_EXPR.format(col='category')} AS category,
         count(*) AS purchases, count(price) AS priced, sum(price) AS revenue
  FROM once LEFT JOIN prices USING (product_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY purchases DESC, category DESC NULLS LAST) AS rank FROM report
"""
