"""SQL statements of the final tables the feed jobs produce, for checking them in DuckDB."""

from foldlab.plans.evaluation_sql import EVALUATE_SQL

_DAY = "DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER)"
_FOLDER = "regexp_extract({c}, '^(.*)/[^/]*$', 1)"
_NAME = "regexp_extract({c}, '([^/]*)$', 1)"

LATE_EVENT_REPORT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM file_events)
SELECT {_DAY.format(c='event_ts')} AS day, count(*) AS n_events,
       CAST(sum(CASE WHEN epoch_us(arrival_ts) - epoch_us(event_ts) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(arrival_ts) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM e GROUP BY 1
"""

FILE_CATALOGUE_FROM_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM file_events),
r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY event_ts DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS n_events
  FROM e
)
SELECT path, size_bytes, content_hash, event_ts AS last_event_ts, n_events FROM r WHERE rn = 1 AND action <> 'deleted'
"""

FILE_EVENT_COUNTS_HOURLY_SQL = """
WITH e AS (SELECT DISTINCT * FROM file_events)
SELECT to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS window_start, action, count(*) AS n,
       CAST(sum(CASE WHEN epoch_us(arrival_ts) - epoch_us(event_ts) > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM e GROUP BY 1, 2
"""

NEW_IMAGES_PER_CLASS_DAILY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM file_events),
l AS (
  SELECT e.*, c.category, {_DAY.format(c='e.event_ts')} AS day
  FROM e JOIN class_map c ON ends_with({_FOLDER.format(c='e.path')}, '/' || c.category)
  WHERE ends_with({_NAME.format(c='e.path')}, '.jpg')
)
SELECT day, category, count(DISTINCT CASE WHEN action = 'created' THEN path END) AS n_created,
       count(DISTINCT CASE WHEN action = 'deleted' THEN path END) AS n_deleted
FROM l GROUP BY day, category HAVING count(DISTINCT CASE WHEN action = 'created' THEN path END) >= 1
"""

MANIFEST_UPSERT_FROM_EVENTS_SQL = f"""
WITH lst AS (
  SELECT folder || '/' || file_name AS path, listed_at AS t, 0 AS prio, CAST(-1 AS BIGINT) AS event_id,
         true AS present, true AS from_listing
  FROM scan_files
),
ev AS (
  SELECT path, event_ts AS t, 1 AS prio, event_id, action <> 'deleted' AS present, false AS from_listing
  FROM (SELECT DISTINCT * FROM file_events)
),
allr AS (SELECT * FROM lst UNION ALL SELECT * FROM ev),
lab AS (
  SELECT a.*, c.category FROM allr a
  JOIN class_map c ON ends_with({_FOLDER.format(c='a.path')}, '/' || c.category)
  WHERE ends_with({_NAME.format(c='a.path')}, '.jpg')
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY t DESC, prio DESC, event_id DESC) AS rn,
         bool_or(from_listing) OVER (PARTITION BY path) AS in_listing
  FROM lab
)
SELECT path, category, in_listing, t AS last_change FROM r WHERE rn = 1 AND present
"""

LIVE_VALIDATION_METRICS_SQL = (
    "SELECT run_tag, fold, epoch, loss, balanced_accuracy, roc_auc, average_precision, n_rows FROM ("
    + EVALUATE_SQL.replace("FROM fold_predictions", "FROM (SELECT * FROM fold_predictions WHERE split = 'val')")
    + ")"
)
