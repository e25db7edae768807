"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

The statements read the input tables as views of the same names
(``shop_events``, ``new_client_events``, ``metrics_export``,
``segment_models``, ``segment_centroids``).  They are written for clarity,
not speed: the silhouette statements enumerate all pairs of users and are
only meant for small test tables.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations


def _clean(table: str, fill_code: bool = True) -> str:
    code = "COALESCE(category_code, 'unknown')" if fill_code else "category_code"
    brand = "COALESCE(brand, 'unknown')" if fill_code else "brand"
    return f"""
    SELECT user_id, CAST(event_time AS DATE) AS event_date, event_time,
           COALESCE(event_type, 'unknown') AS event_type,
           COALESCE(CAST(product_id AS VARCHAR), 'unknown') AS product_id,
           category_id, {code} AS category_code, {brand} AS brand,
           COALESCE(CAST(price AS DOUBLE), 0.0) AS price, user_session, loaded_at
    FROM {table} WHERE user_id IS NOT NULL"""


_RANK = """row_number() OVER (
        PARTITION BY user_id, event_date, event_type, product_id
        ORDER BY event_time ASC NULLS LAST, price ASC NULLS LAST, loaded_at ASC NULLS LAST,
                 category_code ASC NULLS LAST, brand ASC NULLS LAST,
                 user_session ASC NULLS LAST, category_id ASC NULLS LAST)"""

_COLS = (
    "user_id, event_date, event_time, event_type, product_id, category_id, "
    "category_code, brand, price, user_session, loaded_at"
)


def _filtered(table: str, fill_code: bool = True, low: float = 0.0) -> str:
    return f"""
    SELECT {_COLS} FROM (
        SELECT *, {_RANK} AS rn
        FROM ({_clean(table, fill_code)}) c
        WHERE event_type IN ('purchase', 'cart', 'view')
    ) r WHERE rn = 1 AND price BETWEEN {low} AND 10000"""


def _metrics(table: str) -> str:
    return f"""
    SELECT user_id,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
           count(*) FILTER (WHERE event_type = 'view') AS "view",
           count(*) FILTER (WHERE event_type = 'cart') AS cart,
           COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS total_spent,
           COALESCE(avg(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS avg_purchase_price,
           max(event_date) FILTER (WHERE event_type = 'purchase') AS last_purchase_date,
           count(DISTINCT category_code) AS unique_categories,
           count(DISTINCT brand) AS unique_brands,
           CASE WHEN count(*) FILTER (WHERE event_type = 'view') > 0
                THEN CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
                     / count(*) FILTER (WHERE event_type = 'view')
                ELSE 0.0 END AS conversion_rate
    FROM ({_filtered(table)}) f GROUP BY user_id"""


def _rfm(metrics_sql: str, sentinel: bool = False) -> str:
    last = "COALESCE(last_purchase_date, DATE '1900-01-01')" if sentinel else "last_purchase_date"
    return f"""
    SELECT user_id,
           CAST(date_diff('day', {last}, (SELECT max(last_purchase_date) FROM ({metrics_sql}) a)) AS INTEGER) AS recency,
           purchase AS frequency, total_spent AS monetary, avg_purchase_price, "view", cart,
           conversion_rate, unique_brands, unique_categories
    FROM ({metrics_sql}) m"""


def _zscores(rows_sql: str, features: list[str], dev: str = "stddev_samp") -> str:
    mats = ", ".join(f'COALESCE(CAST("{f}" AS DOUBLE), 0.0) AS "{f}"' for f in features)
    stats = ", ".join(f'avg("{f}") AS "{f}_m", {dev}("{f}") AS "{f}_s"' for f in features)
    outs = ", ".join(
        f'CASE WHEN "{f}_s" IS NULL OR "{f}_s" = 0 OR isnan("{f}_s") THEN 0.0 '
        f'ELSE ("{f}" - "{f}_m") / "{f}_s" END AS "{f}"'
        for f in features
    )
    return f"""
    WITH x AS (SELECT user_id, {mats} FROM ({rows_sql}) r),
         s AS (SELECT {stats} FROM x)
    SELECT user_id, {outs} FROM x, s"""


RFM = ["recency", "frequency", "monetary"]
NINE = RFM + ["avg_purchase_price", "view", "cart", "conversion_rate", "unique_brands", "unique_categories"]

CLEAN_EVENTS_SQL = _clean("shop_events")

FILTER_EVENTS_SQL = _filtered("shop_events")

EVENT_DEDUP_SQL = f"SELECT {_COLS} FROM (SELECT *, {_RANK} AS rn FROM ({_clean('shop_events')}) c) r WHERE rn = 1"

CLEANING_STAGE_COUNTS_SQL = f"""
WITH c AS ({_clean('shop_events')}),
     t AS (SELECT * FROM c WHERE event_type IN ('purchase', 'cart', 'view')),
     d AS (SELECT * FROM (SELECT *, {_RANK} AS rn FROM t) r WHERE rn = 1),
     p AS (SELECT * FROM d WHERE price BETWEEN 0 AND 10000)
SELECT 1 AS stage_no, 'input' AS stage, (SELECT count(*) FROM shop_events) AS "rows"
UNION ALL SELECT 2, 'with_user', (SELECT count(*) FROM c)
UNION ALL SELECT 3, 'allowed_type', (SELECT count(*) FROM t)
UNION ALL SELECT 4, 'deduplicated', (SELECT count(*) FROM d)
UNION ALL SELECT 5, 'in_price_range', (SELECT count(*) FROM p)
UNION ALL SELECT 6, 'users', (SELECT count(DISTINCT user_id) FROM p)"""

REJECTED_EVENT_QUARANTINE_SQL = f"""
WITH raw AS (SELECT *, COALESCE(event_type, 'unknown') AS t_filled FROM shop_events),
     early AS (
        SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
               user_id, user_session, loaded_at,
               CASE WHEN user_id IS NULL THEN 'no_user' ELSE 'type_not_allowed' END AS reason
        FROM raw WHERE user_id IS NULL OR t_filled NOT IN ('purchase', 'cart', 'view')),
     cand AS (
        SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
               user_id, user_session, loaded_at,
               CAST(event_time AS DATE) AS event_date, t_filled,
               COALESCE(product_id, 'unknown') AS p_f, COALESCE(category_code, 'unknown') AS c_f,
               COALESCE(brand, 'unknown') AS b_f, COALESCE(price, 0.0) AS price_f
        FROM raw WHERE user_id IS NOT NULL AND t_filled IN ('purchase', 'cart', 'view')),
     ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, event_date, t_filled, p_f
            ORDER BY event_time ASC NULLS LAST, price_f ASC NULLS LAST, loaded_at ASC NULLS LAST,
                     c_f ASC NULLS LAST, b_f ASC NULLS LAST, user_session ASC NULLS LAST,
                     category_id ASC NULLS LAST) AS rn
        FROM cand)
SELECT * FROM early
UNION ALL
SELECT event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, loaded_at,
       CASE WHEN rn > 1 THEN 'duplicate' ELSE 'price_out_of_range' END
FROM ranked WHERE rn > 1 OR NOT (price_f BETWEEN 0 AND 10000)"""

USER_EVENT_COUNTS_SQL = f"""
SELECT user_id, count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
       count(*) FILTER (WHERE event_type = 'view') AS "view",
       count(*) FILTER (WHERE event_type = 'cart') AS cart
FROM ({FILTER_EVENTS_SQL}) f GROUP BY user_id"""

USER_SPEND_STATS_SQL = f"""
SELECT user_id, sum(price) AS total_spent, avg(price) AS avg_purchase_price,
       max(event_date) AS last_purchase_date
FROM ({FILTER_EVENTS_SQL}) f WHERE event_type = 'purchase' GROUP BY user_id"""

USER_DIVERSITY_STATS_SQL = f"""
SELECT user_id, count(DISTINCT category_code) AS unique_categories, count(DISTINCT brand) AS unique_brands
FROM ({FILTER_EVENTS_SQL}) f GROUP BY user_id"""

_EXPLORATORY_FILTERED = _filtered("shop_events", fill_code=False, low=0.01)

USER_CATEGORY_ID_DIVERSITY_SQL = f"""
SELECT user_id, count(DISTINCT category_id) AS unique_category_ids, count(DISTINCT brand) AS unique_brands
FROM ({_EXPLORATORY_FILTERED}) f GROUP BY user_id"""

EXPLORATORY_USER_FEATURES_SQL = f"""
WITH a AS (
    SELECT user_id,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
           count(*) FILTER (WHERE event_type = 'view') AS "view",
           count(*) FILTER (WHERE event_type = 'cart') AS cart,
           COALESCE(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS total_spent,
           COALESCE(avg(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS avg_purchase_price,
           count(DISTINCT category_id) AS unique_category_ids,
           count(DISTINCT brand) AS unique_brands
    FROM ({_EXPLORATORY_FILTERED}) f GROUP BY user_id),
b AS (SELECT *, CASE WHEN "view" > 0 THEN CAST(purchase AS DOUBLE) / "view" ELSE 0.0 END AS conversion_rate FROM a)
SELECT * FROM b
WHERE purchase + "view" + 2 * cart + total_spent + avg_purchase_price + unique_category_ids
      + unique_brands + conversion_rate >= 2"""

USER_METRICS_ETL_SQL = _metrics("shop_events")

EVENTS_TO_RFM_SQL = _rfm(USER_METRICS_ETL_SQL)

SENTINEL_RECENCY_RFM_SQL = _rfm(USER_METRICS_ETL_SQL, sentinel=True)

PURCHASE_ANCHOR_DATE_SQL = f"""
SELECT max(last_purchase_date) AS anchor_date, count(*) FILTER (WHERE purchase > 0) AS buyers
FROM ({USER_METRICS_ETL_SQL}) m"""

RFM_FEATURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev_samp, stddev_pop(x) AS stddev_pop
FROM (SELECT COALESCE(CAST({f} AS DOUBLE), 0.0) AS x FROM ({EVENTS_TO_RFM_SQL}) r) v"""
    for f in RFM
)

RFM_ZSCORES_SAMPLE_SQL = _zscores(EVENTS_TO_RFM_SQL, RFM)

RFM_ZSCORES_POPULATION_SQL = _zscores(EVENTS_TO_RFM_SQL, RFM, "stddev_pop")

NINE_FEATURE_ZSCORES_SQL = _zscores(SENTINEL_RECENCY_RFM_SQL, NINE, "stddev_pop")

_NEW_CLIENT_METRICS = f"""
WITH counts AS (
    SELECT user_id, count(*) FILTER (WHERE event_type = 'purchase') AS purchase,
           count(*) FILTER (WHERE event_type = 'view') AS "view",
           count(*) FILTER (WHERE event_type = 'cart') AS cart
    FROM ({_filtered('new_client_events')}) f GROUP BY user_id),
raw AS (
    SELECT user_id,
           sum(price) FILTER (WHERE event_type = 'purchase') AS total_spent,
           avg(price) FILTER (WHERE event_type = 'purchase') AS avg_purchase_price,
           max(CAST(event_time AS DATE)) FILTER (WHERE event_type = 'purchase') AS last_purchase_date,
           count(DISTINCT category_code) AS unique_categories,
           count(DISTINCT brand) AS unique_brands
    FROM new_client_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.user_id, purchase, "view", cart,
       COALESCE(total_spent, 0.0) AS total_spent, COALESCE(avg_purchase_price, 0.0) AS avg_purchase_price,
       last_purchase_date, COALESCE(unique_categories, 0) AS unique_categories,
       COALESCE(unique_brands, 0) AS unique_brands,
       CASE WHEN "view" > 0 THEN CAST(purchase AS DOUBLE) / "view" ELSE 0.0 END AS conversion_rate
FROM counts c LEFT JOIN raw r ON c.user_id = r.user_id"""

NEW_CLIENT_RFM_SQL = _rfm(_NEW_CLIENT_METRICS)

_DATE_TEXT = r"'^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?)?$'"

METRICS_EXPORT_LOAD_SQL = f"""
SELECT user_id, purchase, "view", cart, total_spent, avg_purchase_price,
       CASE WHEN regexp_matches(trim(last_purchase_date), {_DATE_TEXT})
            THEN CAST(try_strptime(substr(trim(last_purchase_date), 1, 10), '%Y-%m-%d') AS DATE) END
           AS last_purchase_date,
       unique_categories, unique_brands, conversion_rate
FROM metrics_export"""

RFM_PREPARATION_SQL = f"""
SELECT user_id,
       CAST(date_diff('day', last_purchase_date, (SELECT max(last_purchase_date) FROM ({METRICS_EXPORT_LOAD_SQL}) a)) AS INTEGER) AS recency,
       purchase AS frequency, total_spent AS monetary, avg_purchase_price, "view", cart,
       conversion_rate, unique_brands, unique_categories
FROM ({METRICS_EXPORT_LOAD_SQL}) m"""

METRICS_EXPORT_VALIDATION_SQL = f"""
WITH l AS ({METRICS_EXPORT_LOAD_SQL}),
     raw AS (SELECT * FROM metrics_export),
     copies AS (SELECT *, count(*) AS n FROM raw GROUP BY ALL),
     per_user AS (SELECT user_id, count(*) AS variants, sum(n) AS rows FROM copies GROUP BY user_id)
SELECT 'missing_value' AS "check", (SELECT count(*) FROM raw WHERE user_id IS NULL OR purchase IS NULL
       OR "view" IS NULL OR cart IS NULL OR total_spent IS NULL OR avg_purchase_price IS NULL
       OR unique_categories IS NULL OR unique_brands IS NULL OR conversion_rate IS NULL) AS failing_rows
UNION ALL SELECT 'bad_date', (SELECT count(*) FROM raw WHERE last_purchase_date IS NOT NULL
       AND trim(last_purchase_date) <> ''
       AND NOT COALESCE(regexp_matches(trim(last_purchase_date), {_DATE_TEXT})
            AND try_strptime(substr(trim(last_purchase_date), 1, 10), '%Y-%m-%d') IS NOT NULL, FALSE))
UNION ALL SELECT 'negative_amount', (SELECT count(*) FROM raw WHERE total_spent < 0 OR avg_purchase_price < 0)
UNION ALL SELECT 'repeated_row', (SELECT COALESCE(sum(n - 1), 0) FROM copies)
UNION ALL SELECT 'conflicting_user', (SELECT COALESCE(sum(rows) FILTER (WHERE variants > 1), 0) FROM per_user)"""

_K5 = "(SELECT model_id FROM segment_models WHERE model_name = 'rfm_kmeans_k5')"

_NEAREST = f"""
WITH p AS ({RFM_ZSCORES_SAMPLE_SQL}),
d AS (
    SELECT p.user_id, c.cluster,
           (p.recency - c.recency) ^ 2 + (p.frequency - c.frequency) ^ 2 + (p.monetary - c.monetary) ^ 2 AS d2
    FROM p, segment_centroids c WHERE c.model_id = {_K5})
SELECT user_id, cluster, d2 FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d2, cluster) AS rn FROM d) x WHERE rn = 1"""

NEAREST_CENTROID_ASSIGNMENT_SQL = f"SELECT user_id, cluster, sqrt(d2) AS distance FROM ({_NEAREST}) n"


def _classify(rows_sql: str, scaling: str) -> str:
    if scaling == "batch":
        zs = _zscores(rows_sql, RFM)
    else:
        zs = f"""
        SELECT r.user_id,
               {", ".join(f"CASE WHEN m.{f}_std IS NULL OR m.{f}_std = 0 THEN 0.0 ELSE (COALESCE(CAST(r.{f} AS DOUBLE), 0.0) - m.{f}_mean) / m.{f}_std END AS {f}" for f in RFM)}
        FROM ({rows_sql}) r, segment_models m WHERE m.model_name = 'rfm_kmeans_k5'"""
    return f"""
    WITH p AS ({zs}),
    d AS (
        SELECT p.user_id, c.cluster,
               (p.recency - c.recency) ^ 2 + (p.frequency - c.frequency) ^ 2 + (p.monetary - c.monetary) ^ 2 AS d2
        FROM p, segment_centroids c WHERE c.model_id = {_K5})
    SELECT user_id, cluster AS client_class FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d2, cluster) AS rn FROM d) x WHERE rn = 1"""


NEW_CLIENT_SCORING_SQL = _classify(NEW_CLIENT_RFM_SQL, "batch")

NEW_CLIENT_SCORING_MODEL_SCALING_SQL = _classify(NEW_CLIENT_RFM_SQL, "model")

NEW_CLIENT_SCORING_FILTERED_SPEND_SQL = _classify(_rfm(_metrics("new_client_events")), "batch")

CLASSIFIED_CLIENTS_MERGE_SQL = f"""
WITH t AS (SELECT user_id, cluster AS client_class FROM ({NEAREST_CENTROID_ASSIGNMENT_SQL}) a),
     n AS ({NEW_CLIENT_SCORING_SQL})
SELECT user_id, client_class, 'new' AS source FROM n
UNION ALL
SELECT user_id, client_class, 'training' FROM t WHERE user_id NOT IN (SELECT user_id FROM n)"""

_ALL_LABELS = f"""
WITH p AS ({RFM_ZSCORES_SAMPLE_SQL}),
d AS (
    SELECT m.model_id, m.k, p.user_id, p.recency, p.frequency, p.monetary, c.cluster,
           (p.recency - c.recency) ^ 2 + (p.frequency - c.frequency) ^ 2 + (p.monetary - c.monetary) ^ 2 AS d2
    FROM p, segment_centroids c JOIN segment_models m ON c.model_id = m.model_id)
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, user_id ORDER BY d2, cluster) AS rn FROM d) x
WHERE rn = 1"""

FIXED_MODEL_INERTIA_SQL = f"SELECT model_id, k, count(*) AS n_points, sum(d2) AS inertia FROM ({_ALL_LABELS}) l GROUP BY model_id, k"

LABELLED_POINTS_EXPORT_SQL = f"SELECT k, user_id, recency, frequency, monetary, cluster FROM ({_ALL_LABELS}) l"

SEGMENT_SIZE_REPORT_SQL = f"""
WITH l AS ({_ALL_LABELS}),
     n AS (SELECT count(*) AS total FROM ({RFM_ZSCORES_SAMPLE_SQL}) z),
     u AS (SELECT model_id, cluster, count(*) AS users FROM l GROUP BY model_id, cluster)
SELECT c.model_id, m.k, c.cluster, COALESCE(u.users, 0) AS users,
       CASE WHEN n.total > 0 THEN COALESCE(u.users, 0) / n.total ELSE 0.0 END AS share
FROM segment_centroids c JOIN segment_models m ON c.model_id = m.model_id
LEFT JOIN u ON u.model_id = c.model_id AND u.cluster = c.cluster, n"""


def _profile(labelled: str, group: str) -> str:
    aggs = ", ".join(f"avg({f}) AS {f}_mean, median({f}) AS {f}_median, count({f}) AS {f}_count" for f in RFM)
    return f"SELECT {group}, {aggs} FROM ({labelled}) l GROUP BY {group}"


_K5_LABELLED = f"""
SELECT n.user_id, n.cluster, z.recency, z.frequency, z.monetary
FROM ({_NEAREST}) n JOIN ({RFM_ZSCORES_SAMPLE_SQL}) z ON n.user_id = z.user_id"""

CLUSTER_PROFILE_SQL = _profile(_K5_LABELLED, "cluster")

CLUSTER_PROFILE_EXPORT_SQL = _profile(_ALL_LABELS, "k, cluster")

CLUSTER_FEATURE_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT cluster, '{f}' AS feature, {f}_mean AS mean FROM ({CLUSTER_PROFILE_SQL}) p" for f in RFM
)

SEGMENT_VALUE_SUMMARY_SQL = f"""
WITH r AS ({EVENTS_TO_RFM_SQL}),
     l AS (SELECT r.*, n.cluster FROM r JOIN ({_NEAREST}) n ON r.user_id = n.user_id),
     s AS (SELECT cluster, count(*) AS users, count(*) FILTER (WHERE frequency > 0) AS buyers,
                  sum(monetary) AS total_monetary, avg(frequency) AS avg_frequency, avg(recency) AS avg_recency
           FROM l GROUP BY cluster)
SELECT c.cluster, COALESCE(users, 0) AS users, COALESCE(buyers, 0) AS buyers,
       COALESCE(total_monetary, 0.0) AS total_monetary, avg_frequency, avg_recency
FROM segment_centroids c LEFT JOIN s ON c.cluster = s.cluster WHERE c.model_id = {_K5}"""

NEW_CLIENT_SEGMENT_MIX_SQL = f"""
WITH t AS (SELECT cluster, count(*) AS n FROM ({_NEAREST}) a GROUP BY cluster),
     v AS (SELECT client_class AS cluster, count(*) AS n FROM ({NEW_CLIENT_SCORING_SQL}) b GROUP BY client_class),
     j AS (SELECT c.cluster, COALESCE(t.n, 0) AS training_users, COALESCE(v.n, 0) AS new_clients
           FROM segment_centroids c LEFT JOIN t ON c.cluster = t.cluster LEFT JOIN v ON c.cluster = v.cluster
           WHERE c.model_id = {_K5})
SELECT cluster, training_users,
       CASE WHEN sum(training_users) OVER () > 0 THEN training_users / sum(training_users) OVER () ELSE 0.0 END AS training_share,
       new_clients,
       CASE WHEN sum(new_clients) OVER () > 0 THEN new_clients / sum(new_clients) OVER () ELSE 0.0 END AS new_share
FROM j"""

SEGMENT_TRANSITIONS_SQL = f"""
SELECT a.cluster AS from_cluster, b.client_class AS to_cluster, count(*) AS users
FROM ({_NEAREST}) a JOIN ({NEW_CLIENT_SCORING_SQL}) b ON a.user_id = b.user_id
GROUP BY a.cluster, b.client_class"""


def _silhouette(labelled: str, group: str) -> str:
    """Exact silhouette by enumerating all pairs of users (small inputs only)."""
    return f"""
    WITH l AS ({labelled}),
    sizes AS (SELECT {group}, cluster, count(*) AS size FROM l GROUP BY ALL),
    pair AS (
        SELECT a.{group}, a.user_id, a.cluster AS own, b.cluster,
               sum(sqrt((a.recency - b.recency) ^ 2 + (a.frequency - b.frequency) ^ 2
                        + (a.monetary - b.monetary) ^ 2)) AS s
        FROM l a JOIN l b ON a.{group} = b.{group}
        GROUP BY ALL),
    pt AS (
        SELECT p.{group}, p.user_id,
               max(CASE WHEN p.cluster = p.own THEN z.size END) AS own_size,
               max(CASE WHEN p.cluster = p.own AND z.size > 1 THEN p.s / (z.size - 1) END) AS a,
               min(CASE WHEN p.cluster <> p.own THEN p.s / z.size END) AS b
        FROM pair p JOIN sizes z ON p.{group} = z.{group} AND p.cluster = z.cluster
        GROUP BY ALL),
    sc AS (
        SELECT {group}, CASE WHEN own_size <= 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                        ELSE (b - a) / greatest(a, b) END AS s
        FROM pt),
    nc AS (SELECT {group}, count(*) AS clusters FROM sizes GROUP BY ALL)
    SELECT sc.{group}, count(*) AS n_points,
           CASE WHEN max(nc.clusters) >= 2 THEN avg(sc.s) END AS silhouette
    FROM sc JOIN nc ON sc.{group} = nc.{group} GROUP BY sc.{group}"""


EXACT_SILHOUETTE_SQL = f"""
SELECT n_points, silhouette FROM ({_silhouette(f"SELECT 1 AS g, * FROM ({_K5_LABELLED}) q", "g")}) s"""

FIXED_MODEL_ELBOW_SCORES_SQL = f"""
WITH sil AS ({_silhouette(_ALL_LABELS, "model_id")}),
     ine AS ({FIXED_MODEL_INERTIA_SQL})
SELECT i.model_id, i.k, i.inertia, s.silhouette FROM ine i JOIN sil s ON i.model_id = s.model_id"""

SEGMENT_MODEL_LOAD_CHECK_SQL = """
WITH c AS (
    SELECT model_id, count(*) AS n, count(DISTINCT cluster) AS d, min(cluster) AS lo, max(cluster) AS hi,
           count(*) FILTER (WHERE cluster IS NULL) AS null_ids,
           count(*) FILTER (WHERE recency IS NULL OR frequency IS NULL OR monetary IS NULL
                            OR NOT isfinite(recency) OR NOT isfinite(frequency) OR NOT isfinite(monetary)) AS bad
    FROM segment_centroids GROUP BY model_id)
SELECT m.model_id, m.model_name, m.k, COALESCE(c.n, 0) AS n_centroids,
       COALESCE(c.n = m.k AND c.d = m.k AND c.lo = 0 AND c.hi = m.k - 1 AND c.null_ids = 0 AND c.bad = 0
                AND m.features = ['recency', 'frequency', 'monetary']
                AND m.recency_std > 0 AND m.frequency_std > 0 AND m.monetary_std > 0, FALSE) AS valid
FROM segment_models m LEFT JOIN c ON m.model_id = c.model_id"""


#: Products put in the cart and not bought since.
ABANDONED_CARTS_SQL = f"""
    WITH e AS (
        SELECT * FROM ({_filtered("shop_events")}) f WHERE event_date IS NOT NULL AND product_id <> 'unknown'
    ), carts AS (
        SELECT *, max(event_date) OVER (PARTITION BY user_id, product_id) AS latest FROM e WHERE event_type = 'cart'
    )
    SELECT c.user_id, c.product_id, s.cluster AS client_class, c.event_date AS cart_date, c.price
    FROM carts c JOIN ({NEAREST_CENTROID_ASSIGNMENT_SQL}) s USING (user_id)
    WHERE c.event_date = c.latest AND NOT EXISTS (
        SELECT 1 FROM e b WHERE b.event_type = 'purchase' AND b.user_id = c.user_id
                            AND b.product_id = c.product_id AND b.event_date >= c.event_date)"""


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {
        "clean_events": CLEAN_EVENTS_SQL,
        "filter_events": FILTER_EVENTS_SQL,
        "event_dedup": EVENT_DEDUP_SQL,
        "cleaning_stage_counts": CLEANING_STAGE_COUNTS_SQL,
        "rejected_event_quarantine": REJECTED_EVENT_QUARANTINE_SQL,
        "user_event_counts": USER_EVENT_COUNTS_SQL,
        "user_spend_stats": USER_SPEND_STATS_SQL,
        "user_diversity_stats": USER_DIVERSITY_STATS_SQL,
        "user_category_id_diversity": USER_CATEGORY_ID_DIVERSITY_SQL,
        "exploratory_user_features": EXPLORATORY_USER_FEATURES_SQL,
        "user_metrics_etl": USER_METRICS_ETL_SQL,
        "user_metrics_etl_restart": USER_METRICS_ETL_SQL,
        "user_metrics_export_write": USER_METRICS_ETL_SQL,
        "user_metrics_incremental_upsert": USER_METRICS_ETL_SQL,
        "streaming_user_metrics": USER_METRICS_ETL_SQL,
        "streaming_user_metrics_restart": USER_METRICS_ETL_SQL,
        "streaming_clean_events": FILTER_EVENTS_SQL,
        "metrics_export_load": METRICS_EXPORT_LOAD_SQL,
        "metrics_export_validation": METRICS_EXPORT_VALIDATION_SQL,
        "rfm_preparation": RFM_PREPARATION_SQL,
        "events_to_rfm": EVENTS_TO_RFM_SQL,
        "sentinel_recency_rfm": SENTINEL_RECENCY_RFM_SQL,
        "purchase_anchor_date": PURCHASE_ANCHOR_DATE_SQL,
        "rfm_feature_moments": RFM_FEATURE_MOMENTS_SQL,
        "rfm_zscores_sample": RFM_ZSCORES_SAMPLE_SQL,
        "rfm_zscores_population": RFM_ZSCORES_POPULATION_SQL,
        "nine_feature_zscores": NINE_FEATURE_ZSCORES_SQL,
        "new_client_rfm": NEW_CLIENT_RFM_SQL,
        "segment_model_load_check": SEGMENT_MODEL_LOAD_CHECK_SQL,
        "nearest_centroid_assignment": NEAREST_CENTROID_ASSIGNMENT_SQL,
        "new_client_scoring": NEW_CLIENT_SCORING_SQL,
        "new_client_scoring_model_scaling": NEW_CLIENT_SCORING_MODEL_SCALING_SQL,
        "streaming_new_client_scoring": NEW_CLIENT_SCORING_MODEL_SCALING_SQL,
        "new_client_scoring_filtered_spend": NEW_CLIENT_SCORING_FILTERED_SPEND_SQL,
        "classified_clients_merge": CLASSIFIED_CLIENTS_MERGE_SQL,
        "fixed_model_inertia": FIXED_MODEL_INERTIA_SQL,
        "labelled_points_export": LABELLED_POINTS_EXPORT_SQL,
        "segment_size_report": SEGMENT_SIZE_REPORT_SQL,
        "cluster_profile": CLUSTER_PROFILE_SQL,
        "cluster_profile_export": CLUSTER_PROFILE_EXPORT_SQL,
        "cluster_feature_means": CLUSTER_FEATURE_MEANS_SQL,
        "segment_value_summary": SEGMENT_VALUE_SUMMARY_SQL,
        "new_client_segment_mix": NEW_CLIENT_SEGMENT_MIX_SQL,
        "segment_transitions": SEGMENT_TRANSITIONS_SQL,
        "exact_silhouette": EXACT_SILHOUETTE_SQL,
        "abandoned_carts": ABANDONED_CARTS_SQL,
        "fixed_model_elbow_scores": FIXED_MODEL_ELBOW_SCORES_SQL,
    }
