"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a plain SQL statement over the tables registered as views
under their own names (``product_feed``, ``ban_rules``, ...).  The test suite
runs them in DuckDB and compares the results with the Spark jobs.  They are
written for clarity, not speed.
"""

# Positions once, the JSON body when it is one object, and the typed fields.
_PRODUCTS = """
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM product_feed
),
bodies AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                  AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM msgs
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp", j,
    j IS NOT NULL AND list_has_all(json_keys(j), ['product_id','name','description','price',
      'category','brand','stock','sku','tags','images','specifications','created_at',
      'updated_at','index','store_id']) AS decoded,
    CASE json_type(j, '$.product_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.product_id')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.product_id')::VARCHAR END AS product_id,
    CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.name')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.name')::VARCHAR END AS name,
    CASE json_type(j, '$.category') WHEN 'VARCHAR' THEN json_extract_string(j, '$.category')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.category')::VARCHAR END AS category,
    CASE json_type(j, '$.brand') WHEN 'VARCHAR' THEN json_extract_string(j, '$.brand')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.brand')::VARCHAR END AS brand,
    CASE json_type(j, '$.store_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.store_id')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.store_id')::VARCHAR END AS store_id,
    CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category_s,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name_s,
    CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN
      list_transform(list_filter(json_extract(j, '$.tags[*]'), lambda e: json_type(e) = 'VARCHAR'),
                     lambda e: json_extract_string(e, '$')) END AS tag_s,
    CASE WHEN json_type(j, '$.price.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN json_extract_string(j, '$.price.amount')::DOUBLE END AS amount,
    CASE WHEN json_type(j, '$.stock.available') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.stock.available') AS BIGINT)
         WHEN json_type(j, '$.stock.available') = 'DOUBLE'
           AND json_extract_string(j, '$.stock.available')::DOUBLE
               = floor(json_extract_string(j, '$.stock.available')::DOUBLE)
           THEN TRY_CAST(json_extract_string(j, '$.stock.available')::DOUBLE AS BIGINT) END AS available
  FROM bodies
),
bans AS (SELECT DISTINCT rule_type, name FROM ban_rules),
moderated AS (
  SELECT t.*, CASE
      WHEN category_s IN (SELECT name FROM bans WHERE rule_type = 'category') THEN 'category'
      WHEN EXISTS (SELECT 1 FROM bans b WHERE b.rule_type = 'tag' AND list_contains(t.tag_s, b.name)) THEN 'tag'
      WHEN name_s IN (SELECT name FROM bans WHERE rule_type = 'name') THEN 'name' END AS ban_reason
  FROM typed t WHERE decoded
),
accepted AS (SELECT * FROM moderated WHERE ban_reason IS NULL)
"""

BAN_LIST_RULES_SQL = "SELECT DISTINCT rule_type, name FROM ban_rules"

MODERATE_PRODUCTS_SQL = f"""WITH {_PRODUCTS}
SELECT topic, "partition", "offset", product_id,
       CASE WHEN ban_reason IS NULL THEN 'accepted' ELSE 'banned' END AS status, ban_reason
FROM moderated"""

BANNED_BY_CATEGORY_SQL = f"""WITH {_PRODUCTS}
SELECT topic, "partition", "offset",
       coalesce(category_s IN (SELECT name FROM bans WHERE rule_type = 'category'), false) AS banned
FROM typed WHERE decoded"""

BANNED_BY_TAG_SQL = f"""WITH {_PRODUCTS}
SELECT topic, "partition", "offset",
       coalesce(EXISTS (SELECT 1 FROM bans b WHERE b.rule_type = 'tag' AND list_contains(t.tag_s, b.name)), false) AS banned
FROM typed t WHERE decoded"""

BANNED_BY_NAME_SQL = f"""WITH {_PRODUCTS}
SELECT topic, "partition", "offset",
       coalesce(name_s IN (SELECT name FROM bans WHERE rule_type = 'name'), false) AS banned
FROM typed WHERE decoded"""

MODERATION_OUTCOME_COUNTS_SQL = f"""WITH {_PRODUCTS}
SELECT CAST(t."timestamp" AS DATE) AS day,
       CASE WHEN NOT t.decoded THEN 'rejected' WHEN m.ban_reason IS NULL THEN 'accepted'
            ELSE 'banned_' || m.ban_reason END AS outcome,
       count(*) AS messages
FROM typed t LEFT JOIN moderated m USING (topic, "partition", "offset")
GROUP BY ALL"""

BAN_RATE_BY_STORE_SQL = f"""WITH {_PRODUCTS}
SELECT store_id, count(*) AS messages, count(ban_reason) AS banned,
       count(ban_reason) / count(*) AS ban_share
FROM moderated GROUP BY store_id"""

CATEGORY_POPULARITY_SQL = f"""WITH {_PRODUCTS}
SELECT category, count(product_id) AS product_count, avg(amount) AS avg_price,
       sum(available) AS total_stock
FROM accepted GROUP BY category"""

BRAND_POPULARITY_SQL = f"""WITH {_PRODUCTS}
SELECT brand, count(product_id) AS product_count, avg(amount) AS avg_price
FROM accepted GROUP BY brand"""

PRICE_SEGMENTS_SQL = f"""WITH {_PRODUCTS}
SELECT CAST(trunc(amount / 1000) AS INTEGER) AS price_segment_k,
       count(product_id) AS product_count, avg(amount) AS avg_price
FROM accepted GROUP BY 1"""

LOW_STOCK_CURRENT_SQL = f"""WITH {_PRODUCTS},
latest AS (
  SELECT product_id,
    arg_max(name, ("partition", "offset")) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(category, ("partition", "offset")) FILTER (WHERE category IS NOT NULL) AS category,
    arg_max(available, ("partition", "offset")) FILTER (WHERE available IS NOT NULL) AS available_stock,
    arg_max(amount, ("partition", "offset")) FILTER (WHERE amount IS NOT NULL) AS price
  FROM accepted WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT * FROM latest WHERE available_stock < 50"""

UPSERT_CURRENT_PRODUCTS_SQL = f"""WITH {_PRODUCTS},
cur AS (
  SELECT product_id,
    arg_max(struct_pack(name := name, category := category, brand := brand, amount := amount,
             available := available, "partition" := "partition", "offset" := "offset"),
            ("partition", "offset")) AS r
  FROM accepted WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, r.name AS name, r.category AS category, r.brand AS brand, r.amount AS amount,
       r.available AS available, r."partition" AS "partition", r."offset" AS "offset"
FROM cur"""

TOP_RECOMMENDATIONS_SQL = f"""WITH {_PRODUCTS},
recs AS (
  SELECT 'top_category' AS recommendation_type, category AS item_id,
         count(product_id) AS product_count, avg(amount) AS avg_price
  FROM accepted WHERE category IS NOT NULL GROUP BY category
  UNION ALL
  SELECT 'top_brand', brand, count(product_id), avg(amount)
  FROM accepted WHERE brand IS NOT NULL GROUP BY brand
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY recommendation_type
                               ORDER BY product_count DESC, item_id) AS rank
  FROM recs
)
SELECT recommendation_type, CAST(rank AS INTEGER) AS rank, item_id,
       CAST(product_count AS DOUBLE) AS score, product_count, avg_price
FROM ranked WHERE rank <= 10"""

LATE_PRODUCT_MESSAGES_SQL = """WITH p AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM product_feed
),
s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p
),
d AS (
  SELECT *, (epoch_us(prior) - epoch_us("timestamp")) / 1e6 AS delay FROM s
)
SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE delay > 600) AS late_messages,
       max(delay) FILTER (WHERE delay > 600) AS max_delay_s
FROM d GROUP BY "partition\""""

DECODE_PRODUCTS_STRICT_SQL = """WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM product_feed
),
b AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                  AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM msgs
),
k AS (
  SELECT *, list_sort(list_filter(['product_id','name','description','price','category','brand',
      'stock','sku','tags','images','specifications','created_at','updated_at','index','store_id'],
      lambda x: NOT list_contains(json_keys(j), x))) AS missing
  FROM b
)
SELECT topic, "partition", "offset",
  CASE WHEN value IS NULL THEN 'null_value' WHEN j IS NULL THEN 'bad_json'
       WHEN len(missing) > 0 THEN 'missing_keys' END AS reject_reason,
  CASE WHEN j IS NULL THEN NULL ELSE missing END AS missing_keys
FROM k"""

# ---------------------------------------------------------------- monitoring
# The evaluation grid and the instant value of every series at every grid time.
_GRID = """
bounds AS (SELECT epoch_us(min(ts)) AS lo, epoch_us(max(ts)) AS hi FROM broker_metrics),
grid AS (
  SELECT unnest(range(CAST(ceil(lo / 15000000) AS BIGINT) * 15000000,
                      CAST(floor(hi / 15000000) AS BIGINT) * 15000000 + 1, 15000000)) AS t_us
  FROM bounds
),
samples AS (
  SELECT metric, labels,
         array_to_string(list_transform(list_sort(map_entries(labels)),
                                        lambda e: e.key || '=' || e.value), ',') AS series_key,
         epoch_us(ts) AS ts_us, value
  FROM broker_metrics
),
inst AS (
  SELECT g.t_us, s.metric, s.series_key, any_value(s.labels) AS labels,
         arg_max(s.value, (s.ts_us, s.value)) AS value
  FROM grid g JOIN samples s ON s.ts_us > g.t_us - 300000000 AND s.ts_us <= g.t_us
  GROUP BY g.t_us, s.metric, s.series_key
)
"""

METRIC_INSTANT_SQL = f"""WITH {_GRID}
SELECT make_timestamp(t_us) AS t, series_key, value FROM inst WHERE metric = 'kafka_log_size'"""

LOG_SIZE_BY_TOPIC_SQL = f"""WITH {_GRID}
SELECT make_timestamp(t_us) AS t, labels['topic'] AS topic, sum(value) AS size
FROM inst WHERE metric = 'kafka_log_size' GROUP BY ALL"""

LOG_SIZE_BY_BROKER_SQL = f"""WITH {_GRID}
SELECT make_timestamp(t_us) AS t, labels['broker'] AS broker, sum(value) AS size
FROM inst WHERE metric = 'kafka_log_size' GROUP BY ALL"""

TOPIC_TOTAL_SIZE_SQL = f"""WITH {_GRID}
SELECT make_timestamp(t_us) AS t, sum(value) AS size
FROM inst WHERE metric = 'kafka_log_size' AND labels['topic'] = 'store_products_in' GROUP BY ALL"""

PARTITIONS_UNDER_MIN_ISR_SQL = f"""WITH {_GRID}
SELECT make_timestamp(t_us) AS t, sum(value) AS partitions
FROM inst WHERE metric = 'kafka_cluster_partition_underminisr' GROUP BY ALL"""

REPLICA_COUNT_VALUES_SQL = f"""WITH {_GRID}
SELECT make_timestamp(t_us) AS t, value, count(*) AS series
FROM inst WHERE metric = 'kafka_cluster_partition_replicascount' GROUP BY ALL"""

TOPIC_SIZE_WITHOUT_REPLICATION_SQL = f"""WITH {_GRID},
s AS (SELECT t_us, labels['topic'] AS topic, labels['partition'] AS p, sum(value) AS s
      FROM inst WHERE metric = 'kafka_log_size' GROUP BY ALL),
r AS (SELECT t_us, labels['topic'] AS topic, labels['partition'] AS p, sum(value) AS r
      FROM inst WHERE metric = 'kafka_cluster_partition_replicascount' GROUP BY ALL)
SELECT make_timestamp(s.t_us) AS t, s.topic, sum(CASE WHEN r.r <> 0 THEN s.s / r.r END) AS size
FROM s JOIN r ON s.t_us = r.t_us AND s.topic IS NOT DISTINCT FROM r.topic
             AND s.p IS NOT DISTINCT FROM r.p
GROUP BY ALL"""

METRIC_LABEL_VALUES_SQL = """SELECT DISTINCT labels['topic'] AS label_value FROM broker_metrics
WHERE labels['topic'] IS NOT NULL"""

METRIC_SELECT_SQL = """SELECT ts,
  array_to_string(list_transform(list_sort(map_entries(labels)),
                                 lambda e: e.key || '=' || e.value), ',') AS series_key, value
FROM broker_metrics
WHERE metric = 'kafka_jvm_heap_usage' AND labels['area'] = 'heap' AND labels['type'] = 'used'"""

# Runs of consecutive true evaluations per series (gaps and islands).
_RUNS = """
cond AS (
  SELECT t_us, series_key, labels['instance'] AS instance, value FROM inst
  WHERE metric = '{metric}' AND labels['job'] = 'kafka' AND value = {value}
),
islands AS (
  SELECT *, t_us / 15000000 - row_number() OVER (PARTITION BY series_key ORDER BY t_us) AS grp
  FROM cond
),
runs AS (
  SELECT *, min(t_us) OVER (PARTITION BY series_key, grp) AS since FROM islands
)
"""

ALERT_BROKER_DOWN_SQL = f"""WITH {_GRID}, {_RUNS.format(metric='jmx_scrape_error', value=1)}
SELECT make_timestamp(t_us) AS t, instance, 'KafkaBrokerDown' AS alertname,
       'critical' AS severity, 'kafka' AS service, make_timestamp(since) AS active_since
FROM runs WHERE t_us - since >= 60000000"""

ALERT_EXPORTER_DOWN_SQL = f"""WITH {_GRID}, {_RUNS.format(metric='up', value=0)}
SELECT make_timestamp(t_us) AS t, instance, 'KafkaJMXExporterDown' AS alertname,
       'warning' AS severity, 'monitoring' AS service, make_timestamp(since) AS active_since
FROM runs WHERE t_us - since >= 120000000"""

SCRAPE_ERROR_EPISODES_SQL = f"""WITH {_GRID}, {_RUNS.format(metric='jmx_scrape_error', value=1)}
SELECT any_value(instance) AS instance, make_timestamp(since) AS start,
       make_timestamp(max(t_us)) AS "end", count(*) AS ticks
FROM runs GROUP BY series_key, since"""

ALERT_MULTIPLE_BROKERS_DOWN_SQL = f"""WITH {_GRID},
n AS (
  SELECT t_us, count(*) AS n FROM inst
  WHERE metric = 'jmx_scrape_error' AND labels['job'] = 'kafka' AND value = 1
  GROUP BY t_us HAVING count(*) >= 2
),
islands AS (SELECT *, t_us / 15000000 - row_number() OVER (ORDER BY t_us) AS grp FROM n),
runs AS (SELECT *, min(t_us) OVER (PARTITION BY grp) AS since FROM islands)
SELECT make_timestamp(t_us) AS t, n AS value, 'KafkaBrokerDownCritical' AS alertname,
       'critical' AS severity, 'kafka' AS service, make_timestamp(since) AS active_since
FROM runs WHERE t_us - since >= 30000000"""

ALERT_GROUPS_SQL = """SELECT ts, alertname, cluster, service, count(*) AS alerts,
  coalesce(list_sort(list_distinct(list(instance) FILTER (WHERE instance IS NOT NULL))), []) AS instances
FROM alert_feed GROUP BY ts, alertname, cluster, service"""

ALERT_INHIBIT_SQL = """SELECT * FROM alert_feed a
WHERE NOT (a.severity = 'warning' AND EXISTS (
  SELECT 1 FROM alert_feed c WHERE c.severity = 'critical' AND c.ts = a.ts
    AND c.alertname IS NOT DISTINCT FROM a.alertname AND c.cluster IS NOT DISTINCT FROM a.cluster
    AND c.service IS NOT DISTINCT FROM a.service))"""

ALERT_EPISODES_SQL = """SELECT alertname, instance, cluster, service, severity, active_since,
  min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS evaluations, max(value) AS max_value
FROM alert_feed GROUP BY ALL"""

# ------------------------------------------------------------ product views
CATEGORY_VIEW_SQL = f"""WITH {_PRODUCTS}
SELECT category, count(*) AS product_count, avg(amount) AS avg_price,
       sum(available) AS total_available_stock
FROM accepted WHERE category IS NOT NULL GROUP BY category"""

PREMIUM_BRAND_VIEW_SQL = f"""WITH {_PRODUCTS}
SELECT brand, avg(amount) AS avg_price, count(*) AS product_count
FROM accepted WHERE brand IS NOT NULL GROUP BY brand HAVING avg(amount) > 5000"""

LOW_STOCK_VIEW_SQL = f"""WITH {_PRODUCTS}
SELECT product_id,
  arg_max(name, ("partition", "offset")) FILTER (WHERE name IS NOT NULL) AS name,
  arg_max(category, ("partition", "offset")) FILTER (WHERE category IS NOT NULL) AS category,
  arg_max(available, ("partition", "offset")) AS available_stock,
  arg_max(amount, ("partition", "offset")) FILTER (WHERE amount IS NOT NULL) AS price
FROM accepted WHERE product_id IS NOT NULL AND available < 50 GROUP BY product_id"""

# --------------------------------------------------------------- user actions
_ACTIONS = """
a AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM action_feed),
b AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                  AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM a
),
acts AS (
  SELECT CAST("timestamp" AS DATE) AS day,
    CASE WHEN json_type(j, '$.action_type') = 'VARCHAR' THEN json_extract_string(j, '$.action_type') END AS action_type,
    CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
    CASE WHEN json_type(j, '$.query') = 'VARCHAR' THEN json_extract_string(j, '$.query') END AS query,
    CASE WHEN json_type(j, '$.search_query') = 'VARCHAR' THEN json_extract_string(j, '$.search_query') END AS search_query,
    CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN json_extract_string(j, '$.product_id') END AS product_id
  FROM b WHERE j IS NOT NULL
)
"""

ACTION_COUNTS_BY_DAY_SQL = f"""WITH {_ACTIONS}
SELECT day, action_type, count(*) AS actions, count(DISTINCT user_id) AS users
FROM acts GROUP BY ALL"""

SEARCH_QUERY_COUNTS_SQL = f"""WITH {_ACTIONS}
SELECT coalesce(query, search_query) AS query, count(*) AS searches, count(DISTINCT user_id) AS users
FROM acts WHERE action_type = 'search' AND coalesce(query, search_query) IS NOT NULL GROUP BY 1"""

PRODUCT_VIEW_COUNTS_SQL = f"""WITH {_ACTIONS}
SELECT product_id, count(*) AS views, count(DISTINCT user_id) AS users
FROM acts WHERE action_type = 'view' AND product_id IS NOT NULL GROUP BY 1"""

LOG_USER_ACTIONS_SQL = """SELECT request_id,
  CASE WHEN coalesce(user_id, 'anonymous') = '' THEN NULL ELSE coalesce(user_id, 'anonymous') END AS message_key,
  coalesce(user_id, 'anonymous') AS user_id,
  CASE kind WHEN 'search' THEN 'search' WHEN 'product' THEN 'view' ELSE 'recommendation_request' END AS action_type,
  CASE kind WHEN 'search' THEN argument WHEN 'recommendations' THEN 'top_' || coalesce(argument, 'category') END AS query,
  CASE WHEN kind = 'product' THEN argument END AS product_id,
  ts AS "timestamp"
FROM api_requests WHERE kind IN ('search', 'product', 'recommendations')"""

# ------------------------------------------------------------------ search
_POSTINGS = f"""{_PRODUCTS},
docs AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.description') = 'VARCHAR' THEN json_extract_string(j, '$.description') END AS description,
    category_s AS category,
    CASE WHEN json_type(j, '$.brand') = 'VARCHAR' THEN json_extract_string(j, '$.brand') END AS brand,
    tag_s AS tags
  FROM accepted
),
field_terms AS (
  SELECT topic, "partition", "offset", 'name' AS field,
         list_transform(regexp_extract_all(name, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda t: lower(t)) AS terms FROM docs
  UNION ALL
  SELECT topic, "partition", "offset", 'description',
         list_transform(regexp_extract_all(description, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda t: lower(t)) FROM docs
  UNION ALL
  SELECT topic, "partition", "offset", 'category', CASE WHEN category <> '' THEN [category] END FROM docs
  UNION ALL
  SELECT topic, "partition", "offset", 'brand', CASE WHEN brand <> '' THEN [brand] END FROM docs
  UNION ALL
  SELECT topic, "partition", "offset", 'tags', list_filter(tags, lambda t: t IS NOT NULL AND t <> '') FROM docs
),
postings AS (
  SELECT topic, "partition", "offset", field, term, count(*) AS tf, any_value(len(terms)) AS field_length
  FROM (SELECT *, unnest(terms) AS term FROM field_terms WHERE len(terms) > 0)
  GROUP BY topic, "partition", "offset", field, term
)
"""

SEARCH_TERMS_SQL = f"""WITH {_POSTINGS}
SELECT topic, "partition", "offset", field, term, tf, field_length FROM postings"""

_FUZZY = f"""{_POSTINGS},
vocab AS (SELECT DISTINCT field, term FROM postings),
req AS (SELECT request_id, argument FROM api_requests WHERE kind = 'search' AND length(argument) >= 2),
qterms AS (
  SELECT DISTINCT request_id, f.field, unnest(list_distinct(list_transform(
      regexp_extract_all(argument, '[\\p{{L}}\\p{{M}}\\p{{N}}]+'), lambda t: lower(t)))) AS query_term
  FROM req, (VALUES ('name'), ('description')) f(field)
  UNION ALL
  SELECT request_id, f.field, argument FROM req, (VALUES ('category'), ('brand'), ('tags')) f(field)
),
dq AS (SELECT DISTINCT field, query_term,
         CASE WHEN length(query_term) <= 2 THEN 0 WHEN length(query_term) <= 5 THEN 1 ELSE 2 END AS k
       FROM qterms),
m AS (
  SELECT dq.field, dq.query_term, v.term, damerau_levenshtein(dq.query_term, v.term) AS edits, k
  FROM dq JOIN vocab v ON v.field = dq.field
   AND abs(length(v.term) - length(dq.query_term)) <= dq.k
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY field, query_term ORDER BY edits, term) AS rn
  FROM m WHERE edits <= k
),
matches AS (
  SELECT q.request_id, q.field, q.query_term, b.term, CAST(b.edits AS INTEGER) AS edits
  FROM qterms q JOIN best b ON b.field = q.field AND b.query_term = q.query_term WHERE b.rn <= 50
)
"""

FUZZY_TERMS_SQL = f"""WITH {_FUZZY} SELECT * FROM matches"""

ZERO_RESULT_SEARCHES_SQL = f"""WITH {_FUZZY}
SELECT request_id, argument FROM req
WHERE request_id NOT IN (SELECT request_id FROM matches)"""

ANSWER_CATEGORY_BROWSE_SQL = f"""WITH {_PRODUCTS},
reqs AS (SELECT request_id, argument, coalesce("limit", 10) AS k FROM api_requests
         WHERE kind = 'category' AND ("limit" IS NULL OR "limit" BETWEEN 1 AND 100)),
ranked AS (
  SELECT r.request_id, r.k, a."partition", a."offset", a.product_id, a.amount,
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY a.amount ASC NULLS LAST, a."partition", a."offset") AS rank
  FROM reqs r JOIN accepted a ON a.category = r.argument
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, "partition", "offset", product_id, amount
FROM ranked WHERE rank <= k"""

ANSWER_PRODUCT_LOOKUPS_SQL = f"""WITH {_PRODUCTS},
hits AS (
  SELECT r.request_id, a.*,
         row_number() OVER (PARTITION BY r.request_id ORDER BY a."partition", a."offset") AS rn
  FROM api_requests r JOIN accepted a ON a.product_id = r.argument WHERE r.kind = 'product'
)
SELECT request_id, product_id, name, category, brand, amount,
  CASE json_type(j, '$.price.currency') WHEN 'VARCHAR' THEN json_extract_string(j, '$.price.currency')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.price.currency')::VARCHAR END AS currency,
  available,
  coalesce(CASE WHEN json_type(j, '$.tags') = 'ARRAY'
                 AND len(list_filter(json_extract(j, '$.tags[*]'),
                                     lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))) = 0
            THEN list_transform(json_extract(j, '$.tags[*]'), lambda e: json_extract_string(e, '$')) END,
           []) AS tags,
  store_id
FROM hits WHERE rn = 1"""

# ------------------------------------------------------------ recommendations
_RECS = """
rm AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM recommendation_feed),
rb AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                  AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM rm
),
recs AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.item_id') = 'VARCHAR' THEN json_extract_string(j, '$.item_id') END AS item_id,
    CASE WHEN json_type(j, '$.recommendation_type') = 'VARCHAR'
         THEN json_extract_string(j, '$.recommendation_type') END AS recommendation_type,
    CASE WHEN json_type(j, '$.recommendation_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.recommendation_score')::DOUBLE END AS recommendation_score,
    CASE WHEN json_type(j, '$.product_count') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.product_count') AS BIGINT)
         WHEN json_type(j, '$.product_count') = 'DOUBLE'
           AND json_extract_string(j, '$.product_count')::DOUBLE
               = floor(json_extract_string(j, '$.product_count')::DOUBLE)
           THEN TRY_CAST(json_extract_string(j, '$.product_count')::DOUBLE AS BIGINT) END AS product_count,
    CASE WHEN json_type(j, '$.avg_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(j, '$.avg_price')::DOUBLE END AS avg_price,
    CASE WHEN json_type(j, '$.generated_at') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(j, '$.generated_at') AS TIMESTAMPTZ) END AS generated_at
  FROM rb WHERE j IS NOT NULL
),
rec_view AS (
  SELECT item_id,
    arg_max(recommendation_type, ("timestamp", "partition", "offset")) FILTER (WHERE recommendation_type IS NOT NULL) AS recommendation_type,
    arg_max(recommendation_score, ("timestamp", "partition", "offset")) FILTER (WHERE recommendation_score IS NOT NULL) AS score,
    arg_max(product_count, ("timestamp", "partition", "offset")) FILTER (WHERE product_count IS NOT NULL) AS product_count,
    arg_max(avg_price, ("timestamp", "partition", "offset")) FILTER (WHERE avg_price IS NOT NULL) AS avg_price,
    arg_max(generated_at, ("timestamp", "partition", "offset")) FILTER (WHERE generated_at IS NOT NULL) AS generated_at
  FROM recs WHERE item_id IS NOT NULL GROUP BY item_id
)
"""

DECODE_TYPED_STREAMS_SQL = f"""WITH {_RECS}
SELECT topic, "partition", "offset", item_id, recommendation_type, recommendation_score,
       product_count, avg_price, generated_at FROM recs"""

RECOMMENDATION_VIEW_SQL = f"""WITH {_RECS} SELECT * FROM rec_view"""

ANSWER_RECOMMENDATION_REQUESTS_SQL = f"""WITH {_RECS},
reqs AS (
  SELECT request_id, 'top_' || coalesce(argument, 'category') AS wanted, coalesce("limit", 10) AS k
  FROM api_requests
  WHERE kind = 'recommendations' AND ("limit" IS NULL OR "limit" BETWEEN 1 AND 100)
),
ranked AS (
  SELECT r.request_id, r.k, v.*,
         row_number() OVER (PARTITION BY r.request_id ORDER BY v.score DESC NULLS LAST, v.item_id) AS rank
  FROM reqs r JOIN rec_view v ON v.recommendation_type = r.wanted
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, item_id, recommendation_type, score,
       product_count, avg_price
FROM ranked WHERE rank <= k"""

PARSE_PRODUCTS_LENIENT_SQL = """WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM product_feed
),
b AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                  AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM msgs
)
SELECT topic, "partition", "offset",
  CASE json_type(j, '$.product_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.product_id')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.product_id')::VARCHAR END AS product_id,
  CASE json_type(j, '$.name') WHEN 'VARCHAR' THEN json_extract_string(j, '$.name')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.name')::VARCHAR END AS name,
  CASE json_type(j, '$.description') WHEN 'VARCHAR' THEN json_extract_string(j, '$.description')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.description')::VARCHAR END AS description,
  CASE WHEN json_type(j, '$.price.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN json_extract_string(j, '$.price.amount')::DOUBLE END AS amount,
  CASE json_type(j, '$.price.currency') WHEN 'VARCHAR' THEN json_extract_string(j, '$.price.currency')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.price.currency')::VARCHAR END AS currency,
  CASE json_type(j, '$.category') WHEN 'VARCHAR' THEN json_extract_string(j, '$.category')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.category')::VARCHAR END AS category,
  CASE json_type(j, '$.brand') WHEN 'VARCHAR' THEN json_extract_string(j, '$.brand')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.brand')::VARCHAR END AS brand,
  CASE WHEN json_type(j, '$.stock.available') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.stock.available') AS BIGINT)
       WHEN json_type(j, '$.stock.available') = 'DOUBLE'
         AND json_extract_string(j, '$.stock.available')::DOUBLE
             = floor(json_extract_string(j, '$.stock.available')::DOUBLE)
         THEN TRY_CAST(json_extract_string(j, '$.stock.available')::DOUBLE AS BIGINT) END AS available,
  CASE json_type(j, '$.sku') WHEN 'VARCHAR' THEN json_extract_string(j, '$.sku')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.sku')::VARCHAR END AS sku,
  CASE WHEN json_type(j, '$.tags') = 'ARRAY'
        AND len(list_filter(json_extract(j, '$.tags[*]'), lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))) = 0
       THEN list_transform(json_extract(j, '$.tags[*]'), lambda e: json_extract_string(e, '$')) END AS tags,
  CASE json_type(j, '$.created_at') WHEN 'VARCHAR' THEN json_extract_string(j, '$.created_at')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.created_at')::VARCHAR END AS created_at,
  CASE json_type(j, '$.updated_at') WHEN 'VARCHAR' THEN json_extract_string(j, '$.updated_at')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.updated_at')::VARCHAR END AS updated_at,
  CASE json_type(j, '$.store_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.store_id')
    WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.store_id')::VARCHAR END AS store_id,
  "timestamp"
FROM b"""

# ------------------------------------------------------------------ catalog
_STR = "CASE WHEN json_type(j, '$.{k}') = 'VARCHAR' THEN json_extract_string(j, '$.{k}') END"
_STRING_TAGS = """CASE WHEN json_type(j, '$.tags') = 'ARRAY'
        AND len(list_filter(json_extract(j, '$.tags[*]'), lambda e: json_type(e) NOT IN ('VARCHAR', 'NULL'))) = 0
       THEN list_transform(json_extract(j, '$.tags[*]'), lambda e: json_extract_string(e, '$')) END"""

PRODUCT_RESPONSE_SQL = f"""WITH {_PRODUCTS}
SELECT topic, "partition", "offset",
  {_STR.format(k='product_id')} AS product_id, {_STR.format(k='name')} AS name,
  {_STR.format(k='description')} AS description, amount AS price,
  {_STR.format(k='category')} AS category, {_STR.format(k='brand')} AS brand,
  available AS stock, {_STR.format(k='sku')} AS sku,
  coalesce({_STRING_TAGS}, []) AS tags, {_STR.format(k='store_id')} AS store_id
FROM accepted"""

_PRESENT = "(json_type(j, '{p}') IS NOT NULL AND json_type(j, '{p}') <> 'NULL')"

BUILD_PRODUCT_CATALOG_SQL = f"""WITH {_PRODUCTS},
cat AS (
  SELECT *,
    {_STR.format(k='created_at')} AS created_s, {_STR.format(k='updated_at')} AS updated_s,
    CASE WHEN json_type(j, '$.stock.reserved') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(j, '$.stock.reserved') AS BIGINT)
         WHEN json_type(j, '$.stock.reserved') = 'DOUBLE'
           AND json_extract_string(j, '$.stock.reserved')::DOUBLE
               = floor(json_extract_string(j, '$.stock.reserved')::DOUBLE)
           THEN TRY_CAST(json_extract_string(j, '$.stock.reserved')::DOUBLE AS BIGINT) END AS reserved
  FROM accepted
),
cat_times AS (
  SELECT *, TRY_CAST(created_s AS TIMESTAMPTZ) AS created_at, TRY_CAST(updated_s AS TIMESTAMPTZ) AS updated_at
  FROM cat
)
SELECT topic, "partition", "offset", {_STR.format(k='product_id')} AS product_id,
  {_STR.format(k='name')} AS name, {_STR.format(k='description')} AS description,
  {_STR.format(k='category')} AS category, {_STR.format(k='brand')} AS brand, amount,
  CASE WHEN json_type(j, '$.price.currency') = 'VARCHAR' THEN json_extract_string(j, '$.price.currency') END AS currency,
  available, reserved, {_STR.format(k='sku')} AS sku, {_STRING_TAGS} AS tags,
  {_STR.format(k='store_id')} AS store_id, created_at, updated_at
FROM cat_times
WHERE NOT ({_PRESENT.format(p='$.price.amount')} AND amount IS NULL)
  AND NOT ({_PRESENT.format(p='$.stock.available')} AND available IS NULL)
  AND NOT ({_PRESENT.format(p='$.stock.reserved')} AND reserved IS NULL)
  AND NOT ({_PRESENT.format(p='$.tags')} AND {_STRING_TAGS} IS NULL)
  AND NOT ({_PRESENT.format(p='$.created_at')} AND created_at IS NULL)
  AND NOT ({_PRESENT.format(p='$.updated_at')} AND updated_at IS NULL)
  AND NOT coalesce(len(list_filter(json_extract(j, '$.images[*]'),
        lambda e: json_type(e, '$.url') IS NULL OR json_type(e, '$.url') = 'NULL')) > 0, false)"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH prices AS (
  SELECT c.product_id, c.topic, c."partition", c."offset", c.amount, c.currency, m."timestamp" AS sent
  FROM ({BUILD_PRODUCT_CATALOG_SQL}) c
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM product_feed) m USING (topic, "partition", "offset")
  WHERE c.product_id IS NOT NULL AND c.amount IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER w AS number,
    lag(amount) OVER w IS DISTINCT FROM amount OR lag(currency) OVER w IS DISTINCT FROM currency AS changed
  FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY sent, topic, "partition", "offset")
),
runs AS (SELECT *, sum(changed::INT) OVER (PARTITION BY product_id ORDER BY number) AS run FROM numbered),
periods AS (
  SELECT product_id, run, arg_min(topic, number) AS topic, arg_min("partition", number) AS "partition",
    arg_min("offset", number) AS "offset", any_value(amount) AS amount, any_value(currency) AS currency,
    arg_min(sent, number) AS valid_from, count(*) AS messages
  FROM runs GROUP BY product_id, run
)
SELECT product_id, topic, "partition", "offset", amount, currency, valid_from,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY run) AS valid_to, messages
FROM periods"""

READ_PRODUCT_TOPIC_SQL = """SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
FROM product_feed"""

MIRROR_TOPICS_SQL = """SELECT DISTINCT 'source.' || topic AS topic, "partition", "offset", key, value, "timestamp"
FROM (SELECT * FROM product_feed UNION ALL SELECT * FROM action_feed
      UNION ALL SELECT * FROM recommendation_feed)"""

PUBLISH_KEYED_PRODUCTS_SQL = f"""WITH {_PRODUCTS}
SELECT a.topic, a."partition", a."offset", a.product_id AS message_key, decode(m.value) AS value
FROM accepted a JOIN msgs m USING (topic, "partition", "offset")"""

METRIC_FILTER_SQL = """WITH r AS (
  SELECT *, split_part(object_name, ':', 1) AS domain,
         string_split(substr(object_name, strpos(object_name, ':') + 1), ',') AS props
  FROM broker_readings
)
SELECT ts, instance, object_name, attribute_path, attribute, value FROM r
WHERE (domain IN ('java.lang', 'kafka.cluster', 'kafka.controller', 'kafka.log', 'kafka.coordinator.group')
    OR (domain = 'kafka.server' AND len(props) = 2 AND list_has_all(props, ['type=KafkaServer', 'name=BrokerState']))
    OR (domain = 'kafka.server' AND list_has_any(props, ['type=KafkaRequestHandlerPool', 'type=BrokerTopicMetrics',
         'type=FetcherLagMetrics', 'type=FetcherStats', 'type=Request', 'type=Fetch', 'type=Produce',
         'type=ReplicaManager', 'type=ReplicaFetcherManager', 'type=SessionExpireListener',
         'type=controller-channel-metrics', 'type=socket-server-metrics']))
    OR (domain = 'kafka.network' AND list_has_any(props, ['type=RequestChannel', 'type=Processor',
         'type=SocketServer', 'type=RequestMetrics'])))
  AND NOT (domain = 'java.lang' AND list_has_any(props, ['type=ClassLoading', 'type=Compilation', 'type=MemoryManager']))
  AND NOT (domain = 'kafka.controller' AND list_has_all(props, ['type=ControllerChannelManager', 'name=QueueSize']))
  AND NOT (domain = 'kafka.cluster' AND list_contains(props, 'type=Partition') AND list_has_any(props,
         ['name=InSyncReplicasCount', 'name=LastStableOffsetLag', 'name=ReplicasCounts', 'name=UnderReplicated']))
  AND NOT (domain = 'kafka.server' AND list_contains(props, 'type=BrokerTopicMetrics') AND list_has_any(props,
         ['name=FailedProduceRequestsPerSec', 'name=FailedFetchRequestsPerSec', 'name=BytesRejectedPerSec']))"""

APPROX_TOP_SEARCH_QUERIES_SQL = f"""WITH {_ACTIONS}
SELECT coalesce(query, search_query) AS query, count(*) AS searches
FROM acts WHERE action_type = 'search' AND coalesce(query, search_query) IS NOT NULL
GROUP BY 1 ORDER BY searches DESC, query LIMIT 100"""

_STRING = "CASE WHEN json_type(j, '$.{k}') = 'VARCHAR' THEN json_extract_string(j, '$.{k}') END"

ACTION_HISTORY_SQL = f"""SELECT topic, "partition", "offset", CAST("timestamp" AS DATE) AS day,
  {_STRING.format(k='user_id')} AS user_id, {_STRING.format(k='action_type')} AS action_type,
  coalesce({_STRING.format(k='query')}, {_STRING.format(k='search_query')}) AS query,
  {_STRING.format(k='product_id')} AS product_id, {_STRING.format(k='metadata.session_id')} AS session_id,
  TRY_CAST({_STRING.format(k='timestamp')} AS TIMESTAMPTZ) AS action_time
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp",
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
      FROM action_feed)
WHERE j IS NOT NULL"""

REQUEST_LOG_SQL = """SELECT request_id, coalesce(user_id, 'anonymous') AS user_id,
  CASE kind WHEN 'product' THEN 'view' ELSE 'recommendation_request' END AS action_type,
  CASE WHEN kind = 'recommendations' THEN coalesce(argument, 'category') END AS query,
  CASE WHEN kind = 'product' THEN argument END AS product_id, ts AS "timestamp"
FROM api_requests WHERE kind = 'product' OR (kind = 'recommendations' AND coalesce("limit", 10) BETWEEN 1 AND 100)"""

SEARCH_LOG_SQL = LOG_USER_ACTIONS_SQL + " AND kind = 'search'"

# ------------------------------------------------------------ message contracts
_RFC3339 = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"


def _flat_contract_sql(table: str, required: list[str], strings: list[str], numbers: list[str],
                       integers: list[str], objects: dict[str, list[str]], enum_key: str,
                       enum: list[str], date_key: str) -> str:
    """Violations of a one-level contract, written out per key."""
    def t(k):
        return f"json_type(j, '$.{k}')"
    allowed = strings + numbers + integers + list(objects)
    parts = [f"CASE WHEN {t(k)} IS NULL THEN [{{'path': '{k}', 'rule': 'required'}}] END"
             for k in required]
    parts += [f"CASE WHEN {t(k)} IS NOT NULL AND {t(k)} <> 'VARCHAR' THEN [{{'path': '{k}', 'rule': 'type'}}] END"
              for k in strings]
    parts += [f"CASE WHEN {t(k)} IS NOT NULL AND {t(k)} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
              f"THEN [{{'path': '{k}', 'rule': 'type'}}] END" for k in numbers]
    parts += [f"CASE WHEN {t(k)} IS NOT NULL AND NOT ({t(k)} IN ('BIGINT', 'UBIGINT') OR ({t(k)} = 'DOUBLE' "
              f"AND json_extract_string(j, '$.{k}')::DOUBLE = floor(json_extract_string(j, '$.{k}')::DOUBLE))) "
              f"THEN [{{'path': '{k}', 'rule': 'type'}}] END" for k in integers]
    for k, props in objects.items():
        parts.append(f"CASE WHEN {t(k)} IS NOT NULL AND {t(k)} <> 'OBJECT' THEN [{{'path': '{k}', 'rule': 'type'}}] END")
        parts += [f"CASE WHEN {t(k)} = 'OBJECT' AND {t(k + '.' + p)} IS NOT NULL AND {t(k + '.' + p)} <> 'VARCHAR' "
                  f"THEN [{{'path': '{k}.{p}', 'rule': 'type'}}] END" for p in props]
    enum_list = ", ".join(f"'{e}'" for e in enum)
    parts.append(f"CASE WHEN {t(enum_key)} = 'VARCHAR' AND json_extract_string(j, '$.{enum_key}') "
                 f"NOT IN ({enum_list}) THEN [{{'path': '{enum_key}', 'rule': 'enum'}}] END")
    d = f"json_extract_string(j, '$.{date_key}')"
    parts.append(f"CASE WHEN {t(date_key)} = 'VARCHAR' AND NOT (regexp_matches({d}, '{_RFC3339}') "
                 f"AND TRY_CAST(upper({d}) AS TIMESTAMPTZ) IS NOT NULL) "
                 f"THEN [{{'path': '{date_key}', 'rule': 'format'}}] END")
    known = ", ".join(f"'{k}'" for k in allowed)
    parts.append(f"list_transform(list_filter(json_keys(j), lambda k: k NOT IN ({known})), "
                 f"lambda k: {{'path': k, 'rule': 'additional'}})")
    merged = "list_concat(" + ", ".join(f"coalesce({p}, [])" for p in parts) + ")"
    return f"""WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM {table} WHERE value IS NOT NULL),
b AS (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN decode(value) END AS j FROM m),
v AS (SELECT topic, "partition", "offset",
        CASE WHEN j IS NULL THEN [{{'path': '', 'rule': 'json'}}] ELSE list_sort({merged}) END AS violations
      FROM b)
SELECT topic, "partition", "offset", len(violations) = 0 AS valid, violations FROM v"""


VALIDATE_USER_ACTIONS_SQL = _flat_contract_sql(
    "action_feed", ["user_id", "action_type", "timestamp"],
    ["user_id", "action_type", "product_id", "search_query", "timestamp"], [], [],
    {"metadata": ["ip_address", "user_agent", "session_id"]},
    "action_type", ["view", "search", "click", "add_to_cart", "purchase"], "timestamp")

VALIDATE_RECOMMENDATIONS_SQL = _flat_contract_sql(
    "recommendation_feed", ["item_id", "recommendation_type", "recommendation_score", "generated_at"],
    ["item_id", "recommendation_type", "generated_at"], ["recommendation_score", "avg_price"],
    ["product_count"], {"metadata": []},
    "recommendation_type", ["top_category", "top_brand", "trending"], "generated_at")

_URI = r'^[A-Za-z][A-Za-z0-9+.\-]*:[^\s<>"{}|\\^`]+$'
_PRODUCT_KEYS = ["product_id", "name", "description", "price", "category", "brand", "stock", "sku",
                 "tags", "images", "specifications", "created_at", "updated_at", "index", "store_id"]


def _product_contract_sql(complete: bool) -> str:
    """Violations of the product contract: registered (closed, five required keys) or
    complete (every key, all specifications and image alt text required, extra keys allowed)."""
    def t(path):
        return f"json_type(j, '{path}')"

    def v(path, rule, expr=None):
        return f"[{{'path': {expr or repr(path)}, 'rule': '{rule}'}}]"

    def obj(key, props, required, types):
        p = f"$.{key}"
        out = [f"CASE WHEN {t(p)} IS NOT NULL AND {t(p)} <> 'OBJECT' THEN {v(key, 'type')} END"]
        out += [f"CASE WHEN {t(p)} = 'OBJECT' AND {t(p + '.' + r)} IS NULL THEN {v(key + '.' + r, 'required')} END"
                for r in required]
        for prop in props:
            c = t(p + "." + prop)
            out.append(f"CASE WHEN {t(p)} = 'OBJECT' AND {c} IS NOT NULL AND NOT ({types(prop, c, p + '.' + prop)}) "
                       f"THEN {v(key + '.' + prop, 'type')} END")
        if not complete:
            known = ", ".join(f"'{x}'" for x in props)
            out.append(f"CASE WHEN {t(p)} = 'OBJECT' THEN list_transform(list_filter(json_keys(j, '{p}'), "
                       f"lambda k: k NOT IN ({known})), lambda k: {{'path': '{key}.' || k, 'rule': 'additional'}}) END")
        return out

    def string_type(_, c, __):
        return f"{c} = 'VARCHAR'"

    def number_type(_, c, __):
        return f"{c} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

    def integer_type(_, c, path):
        return (f"{c} IN ('BIGINT', 'UBIGINT') OR ({c} = 'DOUBLE' AND json_extract_string(j, '{path}')::DOUBLE"
                f" = floor(json_extract_string(j, '{path}')::DOUBLE))")

    required = _PRODUCT_KEYS if complete else ["product_id", "name", "price", "category", "store_id"]
    strings = ["product_id", "name", "description", "category", "brand", "sku", "index", "store_id",
               "created_at", "updated_at"]
    parts = [f"CASE WHEN {t('$.' + k)} IS NULL THEN {v(k, 'required')} END" for k in required]
    parts += [f"CASE WHEN {t('$.' + k)} IS NOT NULL AND {t('$.' + k)} <> 'VARCHAR' THEN {v(k, 'type')} END"
              for k in strings]
    parts += obj("price", ["amount", "currency"], ["amount", "currency"],
                 lambda prop, c, path: number_type(prop, c, path) if prop == "amount" else string_type(prop, c, path))
    parts += obj("stock", ["available", "reserved"], ["available", "reserved"], integer_type)
    specs = ["weight", "dimensions", "battery_life", "water_resistance"]
    parts += obj("specifications", specs, specs if complete else [], string_type)
    parts.append(f"CASE WHEN {t('$.tags')} IS NOT NULL AND {t('$.tags')} <> 'ARRAY' THEN {v('tags', 'type')} END")
    parts.append(f"CASE WHEN {t('$.tags')} = 'ARRAY' THEN flatten(list_transform(json_extract(j, '$.tags[*]'), "
                 f"lambda e, i: CASE WHEN json_type(e) <> 'VARCHAR' THEN "
                 f"[{{'path': 'tags[' || (i - 1) || ']', 'rule': 'type'}}] ELSE [] END)) END")
    parts.append(f"CASE WHEN {t('$.images')} IS NOT NULL AND {t('$.images')} <> 'ARRAY' THEN {v('images', 'type')} END")
    img = "'images[' || (i - 1) || ']'"
    image_checks = [
        f"CASE WHEN json_type(e) <> 'OBJECT' THEN [{{'path': {img}, 'rule': 'type'}}] END",
        f"CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.url') IS NULL "
        f"THEN [{{'path': {img} || '.url', 'rule': 'required'}}] END",
        f"CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.url') IS NOT NULL AND json_type(e, '$.url') <> 'VARCHAR' "
        f"THEN [{{'path': {img} || '.url', 'rule': 'type'}}] END",
        f"CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.url') = 'VARCHAR' "
        f"AND NOT regexp_matches(json_extract_string(e, '$.url'), '{_URI}') "
        f"THEN [{{'path': {img} || '.url', 'rule': 'format'}}] END",
        f"CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.alt') IS NOT NULL AND json_type(e, '$.alt') <> 'VARCHAR' "
        f"THEN [{{'path': {img} || '.alt', 'rule': 'type'}}] END",
    ]
    if complete:
        image_checks.append(f"CASE WHEN json_type(e) = 'OBJECT' AND json_type(e, '$.alt') IS NULL "
                            f"THEN [{{'path': {img} || '.alt', 'rule': 'required'}}] END")
    else:
        image_checks.append(f"CASE WHEN json_type(e) = 'OBJECT' THEN list_transform(list_filter(json_keys(e), "
                            f"lambda k: k NOT IN ('url', 'alt')), lambda k: {{'path': {img} || '.' || k, "
                            f"'rule': 'additional'}}) END")
    merged_image = "list_concat(" + ", ".join(f"coalesce({c}, [])" for c in image_checks) + ")"
    parts.append(f"CASE WHEN {t('$.images')} = 'ARRAY' THEN flatten(list_transform(json_extract(j, '$.images[*]'), "
                 f"lambda e, i: {merged_image})) END")
    for k in ("created_at", "updated_at"):
        d = f"json_extract_string(j, '$.{k}')"
        parts.append(f"CASE WHEN {t('$.' + k)} = 'VARCHAR' AND NOT (regexp_matches({d}, '{_RFC3339}') "
                     f"AND TRY_CAST(upper({d}) AS TIMESTAMPTZ) IS NOT NULL) THEN {v(k, 'format')} END")
    if not complete:
        known = ", ".join(f"'{k}'" for k in _PRODUCT_KEYS)
        parts.append(f"list_transform(list_filter(json_keys(j), lambda k: k NOT IN ({known})), "
                     f"lambda k: {{'path': k, 'rule': 'additional'}})")
    merged = "list_concat(" + ", ".join(f"coalesce({p}, [])" for p in parts) + ")"
    return f"""WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM product_feed WHERE value IS NOT NULL),
b AS (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN decode(value) END AS j FROM m),
v AS (SELECT topic, "partition", "offset",
        CASE WHEN j IS NULL THEN [{{'path': '', 'rule': 'json'}}] ELSE list_sort({merged}) END AS violations
      FROM b)
SELECT topic, "partition", "offset", len(violations) = 0 AS valid, violations FROM v"""


VALIDATE_PRODUCTS_REGISTERED_SQL = _product_contract_sql(complete=False)
VALIDATE_PRODUCTS_COMPLETE_SQL = _product_contract_sql(complete=True)
