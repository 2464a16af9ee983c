"""DuckDB statements of the listing reports, used to test the Spark plans."""

_FILES = """SELECT file_path,
       NULLIF(regexp_extract(file_path, '(?:^|/)raw/([^/]+)', 1), '') AS entity,
       NULLIF(regexp_extract(file_path, 'batch_id=([^/]*)', 1), '') AS batch_id,
       n_bytes, modified_at AT TIME ZONE 'UTC' AS modified_at FROM landed_files"""

BATCH_FILES_SQL = f"""
SELECT file_path, entity, batch_id, (batch_id IS NOT NULL AND suffix(file_path, '.csv')) AS is_data,
       n_bytes, modified_at FROM ({_FILES})"""

BATCH_MANIFEST_SQL = f"""WITH f AS ({BATCH_FILES_SQL}),
d AS (SELECT * FROM f WHERE is_data),
grid AS (SELECT b.batch_id, e.entity FROM (SELECT DISTINCT batch_id FROM d) b,
         (VALUES ('customers'), ('products'), ('orders')) e(entity)),
agg AS (SELECT g.batch_id, g.entity, count(d.file_path) AS n_files,
               coalesce(sum(d.n_bytes), 0)::BIGINT AS n_bytes
        FROM grid g LEFT JOIN d ON g.batch_id = d.batch_id AND g.entity = d.entity GROUP BY ALL)
SELECT batch_id, entity, n_files, n_bytes,
       min(n_files) OVER (PARTITION BY batch_id) > 0 AS complete FROM agg"""

LATEST_BATCH_SQL = f"""
SELECT max(batch_id) AS batch_id FROM ({_FILES}) WHERE entity = 'orders' AND batch_id IS NOT NULL"""

LANDING_DELAYS_SQL = f"""
SELECT batch_id, entity, count(*) AS n_files, min(modified_at) AS first_modified_at,
       max(modified_at) AS last_modified_at,
       floor(date_diff('second', CASE WHEN regexp_full_match(batch_id, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}')
                       THEN try_strptime(batch_id, '%Y-%m-%d_%H-%M')::TIMESTAMP END,
                       max(modified_at)) / 60)::BIGINT AS minutes_after_batch
FROM ({BATCH_FILES_SQL}) WHERE is_data GROUP BY batch_id, entity"""
