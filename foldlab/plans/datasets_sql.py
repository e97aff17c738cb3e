"""SQL statements of what the dataset jobs compute, for checking them in DuckDB.

Each statement reads the input tables by name. Seeded membership uses the same
md5 keys as the Spark jobs, so split rows can be checked exactly.
"""


SCAN_LABELLED_FILES_SQL = """
WITH l AS (
  SELECT f.file_id, f.listed_at, f.folder || '/' || f.file_name AS path, f.file_name, c.category, c.target
  FROM scan_files f JOIN class_map c ON regexp_extract(f.folder, '([^/]*)$', 1) = c.category
)
SELECT file_id, path, file_name, category, target FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) AS rn FROM l
) WHERE rn = 1
"""

FILTER_BY_SUFFIX_SQL = "SELECT file_id, file_name FROM scan_files WHERE ends_with(file_name, '.jpg')"

EXTRACT_FILE_INDEX_SQL = r"""
SELECT file_id, TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.jpg$', 1) AS BIGINT) AS file_index FROM scan_files
"""

BUILD_PATH_SQL = """
SELECT file_id, folder || '/' || file_name AS built_path,
       coalesce(folder || '/' || file_name = path, false) AS matches_listing
FROM scan_files
"""

WITH_ROW_ID_SQL = "SELECT file_id, CAST(row_number() OVER (ORDER BY listed_at, file_id) - 1 AS BIGINT) AS row_id FROM scan_files"

BUILD_MANIFEST_SQL = r"""
WITH l AS (
  SELECT DISTINCT f.folder || '/' || f.file_name AS path, f.file_name, c.category, c.target
  FROM scan_files f JOIN class_map c ON regexp_extract(f.folder, '([^/]*)$', 1) = c.category
  WHERE ends_with(f.file_name, '.jpg')
)
SELECT CAST(row_number() OVER (ORDER BY target, encode(path)) - 1 AS BIGINT) AS sample_id,
       TRY_CAST(regexp_extract(file_name, '_([0-9]+)\.jpg$', 1) AS BIGINT) AS file_index, path, category
FROM l
"""

MANIFEST_CSV_ROUND_TRIP_SQL = "SELECT sample_id, dataset, file_index, path, category, written_at FROM manifest_entries"

COUNT_ROWS_SQL = """
SELECT dataset, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples,
       count(DISTINCT CASE WHEN category IS NOT NULL AND path IS NOT NULL THEN sample_id END) AS n_labelled
FROM manifest_entries GROUP BY dataset
"""

DISTINCT_CLASSES_SQL = """
SELECT dataset, category, min(sample_id) AS first_sample_id,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY min(sample_id), category) AS INTEGER) AS position
FROM manifest_entries WHERE category IS NOT NULL GROUP BY dataset, category
"""

CLASS_COUNTS_SQL = """
SELECT dataset, category, count(DISTINCT sample_id) AS n,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY count(DISTINCT sample_id) DESC, encode(category)) AS INTEGER) AS rank
FROM manifest_entries WHERE category IS NOT NULL GROUP BY dataset, category
"""

PREVIEW_SQL = """
SELECT dataset, CAST(rank AS INTEGER) AS rank, sample_id, file_index, path, category, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY sample_id) AS rank
  FROM (SELECT DISTINCT * FROM manifest_entries)
) WHERE rank <= 5
"""

ENCODE_LABELS_SQL = """
SELECT DISTINCT m.sample_id, m.category, c.target
FROM manifest_entries m JOIN class_map c ON m.category = c.category
"""

SPLIT_FEATURES_LABEL_SQL = "SELECT DISTINCT sample_id, dataset, file_index, path, written_at FROM manifest_entries"

CATEGORY_AUDIT_SQL = r"""
WITH e AS (SELECT DISTINCT sample_id, dataset, category FROM manifest_entries),
odd AS (
  SELECT dataset, category, count(DISTINCT sample_id) AS n FROM e
  WHERE category IS NULL OR category NOT IN (SELECT category FROM class_map)
  GROUP BY dataset, category
)
SELECT o.dataset, o.category, o.n, c.category AS loose_match
FROM odd o LEFT JOIN class_map c
  ON lower(c.category) = regexp_replace(lower(regexp_replace(o.category, '^[\s\x{00A0}\x{000B}]+|[\s\x{00A0}\x{000B}]+$', '', 'g')), '[ \x{00A0}]', '_', 'g')
"""

UNLABELLED_FOLDER_REPORT_SQL = """
SELECT folder, count(DISTINCT folder || '/' || file_name) AS n_files,
       count(DISTINCT CASE WHEN ends_with(lower(file_name), '.jpg') OR ends_with(lower(file_name), '.jpeg')
                           OR ends_with(lower(file_name), '.png') THEN folder || '/' || file_name END) AS n_images
FROM scan_files
WHERE regexp_extract(folder, '([^/]*)$', 1) NOT IN (SELECT category FROM class_map)
GROUP BY folder
"""

REPEATED_LISTINGS_SQL = """
SELECT folder || '/' || file_name AS path, count(*) AS n_listings, min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at, count(DISTINCT content_hash) AS n_hashes
FROM scan_files GROUP BY 1 HAVING count(*) >= 2
"""

# Valid samples and the quota rule, shared by the split statements.
_SAMPLES = """
s AS (
  SELECT DISTINCT m.dataset, m.sample_id, c.target
  FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
c AS (SELECT dataset, target, count(*) AS n FROM s GROUP BY dataset, target),
qt0 AS (SELECT *, sum(n) OVER (PARTITION BY dataset) AS nn FROM c),
qt1 AS (SELECT *, (nn + 4) // 5 AS h FROM qt0),
qt2 AS (SELECT *, (n * h) // nn AS base, (n * h) % nn AS rem FROM qt1),
qt3 AS (SELECT *, h - sum(base) OVER (PARTITION BY dataset) AS lft,
               row_number() OVER (PARTITION BY dataset ORDER BY rem DESC, target) AS ord FROM qt2),
qt AS (SELECT dataset, target, n, base + CASE WHEN ord <= lft THEN 1 ELSE 0 END AS q_test FROM qt3),
f0 AS (SELECT dataset, target, fold, greatest(0, (n - q_test - fold + 4) // 5) AS nf
       FROM qt CROSS JOIN (SELECT CAST(range AS INTEGER) AS fold FROM range(5))),
f1 AS (SELECT *, sum(nf) OVER (PARTITION BY dataset, fold) AS nn FROM f0),
f2 AS (SELECT *, (nn + 4) // 5 AS h FROM f1),
f3 AS (SELECT *, CASE WHEN nn > 0 THEN (nf * h) // nn ELSE 0 END AS base,
               CASE WHEN nn > 0 THEN (nf * h) % nn ELSE 0 END AS rem FROM f2),
f4 AS (SELECT *, h - sum(base) OVER (PARTITION BY dataset, fold) AS lft,
               row_number() OVER (PARTITION BY dataset, fold ORDER BY rem DESC, target) AS ord FROM f3),
qv AS (SELECT dataset, target, fold, nf, base + CASE WHEN ord <= lft THEN 1 ELSE 0 END AS q_val FROM f4)
"""

SPLIT_CLASS_COUNTS_SQL = "WITH " + _SAMPLES + """,
parts AS (
  SELECT dataset, target, 'test' AS split, CAST(NULL AS INTEGER) AS fold, q_test AS n FROM qt
  UNION ALL SELECT dataset, target, 'val', fold, q_val FROM qv
  UNION ALL SELECT dataset, target, 'train', fold, nf - q_val FROM qv
)
SELECT p.dataset, p.split, p.fold, cm.category, CAST(p.n AS BIGINT) AS n
FROM parts p JOIN class_map cm ON p.target = cm.target WHERE p.n > 0
"""

PREPARE_SPLITS_SQL = "WITH " + _SAMPLES + """,
r AS (
  SELECT s.*, row_number() OVER (PARTITION BY dataset, target
         ORDER BY md5('split:1:' || CAST(sample_id AS VARCHAR)), sample_id) - 1 AS rk
  FROM s
),
d AS (SELECT r.*, rk - q_test AS dealt FROM r JOIN qt USING (dataset, target))
SELECT d.dataset, d.sample_id, d.target,
       CASE WHEN d.dealt < 0 THEN 'test' WHEN d.dealt // 5 < qv.q_val THEN 'val' ELSE 'train' END AS split,
       CASE WHEN d.dealt >= 0 THEN CAST(d.dealt % 5 AS INTEGER) END AS fold
FROM d LEFT JOIN qv ON d.dataset = qv.dataset AND d.target = qv.target AND d.dealt >= 0 AND qv.fold = d.dealt % 5
"""

STRATIFIED_SPLIT_SQL = "WITH " + _SAMPLES + """,
r AS (
  SELECT s.*, row_number() OVER (PARTITION BY dataset, target
         ORDER BY md5('test:1:' || CAST(sample_id AS VARCHAR)), sample_id) - 1 AS rk
  FROM s
)
SELECT r.dataset, r.sample_id, r.target, r.rk < qt.q_test AS held FROM r JOIN qt USING (dataset, target)
"""

STRATIFIED_FOLDS_SQL = "WITH " + _SAMPLES + """
SELECT dataset, sample_id, target, CAST((row_number() OVER (PARTITION BY dataset, target
       ORDER BY md5('fold:1:' || CAST(sample_id AS VARCHAR)), sample_id) - 1) % 5 AS INTEGER) AS fold
FROM s
"""

SHUFFLE_ROWS_SQL = "WITH " + _SAMPLES + """
SELECT dataset, sample_id, CAST(row_number() OVER (PARTITION BY dataset
       ORDER BY md5('shuffle:1:' || CAST(sample_id AS VARCHAR)), sample_id) - 1 AS BIGINT) AS position
FROM s
"""

FOLD_CLASS_BALANCE_SQL = "WITH " + _SAMPLES + """,
parts AS (
  SELECT dataset, target, 'test' AS split, CAST(NULL AS INTEGER) AS fold, q_test AS n FROM qt
  UNION ALL SELECT dataset, target, 'val', fold, q_val FROM qv
  UNION ALL SELECT dataset, target, 'train', fold, nf - q_val FROM qv
),
pos AS (SELECT * FROM parts WHERE n > 0),
pk AS (SELECT DISTINCT dataset, split, fold FROM pos),
cls AS (SELECT dataset, target, sum(n) AS cn FROM pos GROUP BY dataset, target),
cls2 AS (SELECT *, cn / sum(cn) OVER (PARTITION BY dataset) AS dataset_share FROM cls),
grid AS (
  SELECT pk.dataset, pk.split, pk.fold, cls2.target, coalesce(p.n, 0) AS n, cls2.dataset_share
  FROM pk JOIN cls2 ON pk.dataset = cls2.dataset
  LEFT JOIN pos p ON p.dataset = pk.dataset AND p.split = pk.split AND p.fold IS NOT DISTINCT FROM pk.fold
    AND p.target = cls2.target
),
sh AS (SELECT *, n / sum(n) OVER (PARTITION BY dataset, split, fold) AS share FROM grid)
SELECT sh.dataset, sh.split, sh.fold, cm.category, CAST(sh.n AS BIGINT) AS n, sh.share, sh.dataset_share,
       sh.share - sh.dataset_share AS share_gap
FROM sh JOIN class_map cm ON sh.target = cm.target
"""

SPLIT_LEAKAGE_CHECK_SQL = "WITH sp AS (" + PREPARE_SPLITS_SQL + """),
sm AS (
  SELECT DISTINCT m.dataset, m.sample_id, m.path
  FROM manifest_entries m JOIN class_map c ON m.category = c.category WHERE m.path IS NOT NULL
),
li AS (
  SELECT p, content_hash FROM (
    SELECT folder || '/' || file_name AS p, content_hash,
           row_number() OVER (PARTITION BY folder || '/' || file_name ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM scan_files
  ) WHERE rn = 1
),
a AS (
  SELECT sp.dataset, sp.sample_id, sm.path, li.content_hash,
         CASE WHEN sp.fold IS NULL THEN sp.split ELSE sp.split || ':' || CAST(sp.fold AS VARCHAR) END AS part
  FROM sp JOIN sm ON sp.dataset = sm.dataset AND sp.sample_id = sm.sample_id LEFT JOIN li ON sm.path = li.p
),
g AS (
  SELECT dataset, 'path' AS kind, path AS key, count(*) AS ns, count(DISTINCT path) AS np,
         list_sort(list_distinct(list(part))) AS parts
  FROM a GROUP BY dataset, path HAVING count(*) >= 2
  UNION ALL
  SELECT dataset, 'content', content_hash, count(*), count(DISTINCT path), list_sort(list_distinct(list(part)))
  FROM a WHERE content_hash IS NOT NULL GROUP BY dataset, content_hash
  HAVING count(*) >= 2 AND count(DISTINCT path) >= 2
)
SELECT dataset, kind, key, CAST(ns AS BIGINT) AS n_samples, CAST(np AS BIGINT) AS n_paths,
       CAST(len(parts) AS BIGINT) AS n_parts, parts, len(parts) >= 2 AS leaks
FROM g
"""

# Batches of 32 over three epochs: train rows in a fresh seeded order per epoch,
# val rows and (once per fold) test rows in sample_id order.
ASSIGN_BATCHES_SQL = "WITH sp AS (" + PREPARE_SPLITS_SQL + """),
c AS (
  SELECT sp.dataset, sp.fold, sp.split, e.epoch, sp.sample_id FROM sp, (SELECT CAST(range AS INTEGER) AS epoch FROM range(3)) e
  WHERE sp.split <> 'test'
  UNION ALL
  SELECT sp.dataset, f.fold, sp.split, e.epoch, sp.sample_id
  FROM sp, (SELECT CAST(range AS INTEGER) AS fold FROM range(5)) f, (SELECT CAST(range AS INTEGER) AS epoch FROM range(3)) e
  WHERE sp.split = 'test'
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY dataset, fold, split, epoch
    ORDER BY CASE WHEN split = 'train' THEN md5('batch:1:' || CAST(epoch AS VARCHAR) || ':' || CAST(sample_id AS VARCHAR)) ELSE '' END,
             sample_id) - 1 AS position
  FROM c
)
SELECT dataset, fold, split, epoch, sample_id, CAST(position AS BIGINT) AS position, CAST(position // 32 AS BIGINT) AS batch_no FROM r
"""

# Folds dealt per class in seeded order, then the quota rule inside each fold
# picks its validation rows in another seeded order.
SPLIT_WITHIN_FOLDS_SQL = """
WITH s AS (
  SELECT DISTINCT m.dataset, m.sample_id, c.target
  FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
f AS (
  SELECT s.*, CAST((row_number() OVER (PARTITION BY dataset, target
         ORDER BY md5('fold:1:' || CAST(sample_id AS VARCHAR)), sample_id) - 1) % 5 AS INTEGER) AS fold
  FROM s
),
c AS (SELECT dataset, fold, target, count(*) AS n FROM f GROUP BY dataset, fold, target),
q0 AS (SELECT *, sum(n) OVER (PARTITION BY dataset, fold) AS nn FROM c),
q1 AS (SELECT *, (nn + 4) // 5 AS h FROM q0),
q2 AS (SELECT *, (n * h) // nn AS base, (n * h) % nn AS rem FROM q1),
q3 AS (SELECT *, h - sum(base) OVER (PARTITION BY dataset, fold) AS lft,
              row_number() OVER (PARTITION BY dataset, fold ORDER BY rem DESC, target) AS ord FROM q2),
q AS (SELECT dataset, fold, target, base + CASE WHEN ord <= lft THEN 1 ELSE 0 END AS q_val FROM q3),
r AS (
  SELECT f.*, row_number() OVER (PARTITION BY dataset, fold, target
         ORDER BY md5('val:1:' || CAST(sample_id AS VARCHAR)), sample_id) - 1 AS rk
  FROM f
)
SELECT r.dataset, r.sample_id, r.fold, r.target, CASE WHEN r.rk < q.q_val THEN 'val' ELSE 'train' END AS split
FROM r JOIN q ON r.dataset = q.dataset AND r.fold = q.fold AND r.target = q.target
"""
