"""SQL statements of what the image bookkeeping jobs compute, for checking them in DuckDB."""

from foldlab.plans.datasets_sql import PREPARE_SPLITS_SQL

IMAGE_SHAPE_PROFILE_SQL = """
SELECT height, width, channels, mode,
       CAST(sum(CASE WHEN pixels IS NOT NULL AND octet_length(pixels) = height * width * channels THEN 1 ELSE 0 END) AS BIGINT) AS n_ok,
       CAST(sum(CASE WHEN pixels IS NOT NULL AND octet_length(pixels) <> height * width * channels THEN 1 ELSE 0 END) AS BIGINT) AS n_corrupt,
       CAST(sum(CASE WHEN pixels IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unreadable
FROM scan_images GROUP BY height, width, channels, mode
"""

JOIN_IMAGES_TO_MANIFEST_SQL = """
WITH s AS (
  SELECT DISTINCT m.sample_id, m.path FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
l AS (
  SELECT p, file_id FROM (
    SELECT folder || '/' || file_name AS p, file_id,
           row_number() OVER (PARTITION BY folder || '/' || file_name ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM scan_files
  ) WHERE rn = 1
)
SELECT s.sample_id, l.file_id, i.height, i.width, i.channels,
       CASE WHEN l.file_id IS NULL OR i.file_id IS NULL OR i.pixels IS NULL THEN 'missing'
            WHEN octet_length(i.pixels) <> i.height * i.width * i.channels THEN 'corrupt' ELSE 'ok' END AS status
FROM s LEFT JOIN l ON s.path = l.p LEFT JOIN scan_images i ON l.file_id = i.file_id
"""

# Per readable image and RGB channel: the channel's bytes / 255 (grey repeated,
# alpha dropped), their mean and their n - 1 deviation.
_IMAGE_STATS = """
r AS (
  SELECT file_id, height * width AS n, channels, hex(pixels) AS hx FROM scan_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = height * width * channels
),
k AS (SELECT file_id, channels, hx, unnest(range(n * 3)) AS k FROM r),
v AS (
  SELECT file_id, CAST(k % 3 AS INTEGER) AS channel,
         CAST('0x' || substr(hx, 2 * ((k // 3) * channels + CASE WHEN channels >= 3 THEN k % 3 ELSE 0 END) + 1, 2) AS INTEGER) / 255.0 AS x
  FROM k
),
st AS (SELECT file_id, channel, avg(x) AS mean, stddev_samp(x) AS std FROM v GROUP BY file_id, channel)
"""

IMAGE_CHANNEL_STATS_SQL = "WITH " + _IMAGE_STATS + "SELECT file_id, channel, mean, std FROM st"

DATASET_CHANNEL_STATS_SQL = "WITH " + _IMAGE_STATS + """,
s AS (
  SELECT DISTINCT m.dataset, m.sample_id, m.path FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
l AS (
  SELECT p, file_id FROM (
    SELECT folder || '/' || file_name AS p, file_id,
           row_number() OVER (PARTITION BY folder || '/' || file_name ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM scan_files
  ) WHERE rn = 1
)
SELECT s.dataset, st.channel, avg(st.mean) AS mean, avg(st.std) AS std, CAST(count(*) AS BIGINT) AS n_images
FROM s JOIN l ON s.path = l.p JOIN st ON st.file_id = l.file_id
GROUP BY s.dataset, st.channel
"""

# Training-image statistics of each fold: the dataset rule over the fold's train samples.
FOLD_CHANNEL_STATS_SQL = "WITH sp AS (" + PREPARE_SPLITS_SQL + "), " + _IMAGE_STATS + """,
s AS (
  SELECT DISTINCT m.dataset, m.sample_id, m.path FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
l AS (
  SELECT p, file_id FROM (
    SELECT folder || '/' || file_name AS p, file_id,
           row_number() OVER (PARTITION BY folder || '/' || file_name ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM scan_files
  ) WHERE rn = 1
)
SELECT sp.dataset, sp.fold, st.channel, avg(st.mean) AS mean, avg(st.std) AS std, CAST(count(*) AS BIGINT) AS n_images
FROM sp JOIN s ON sp.dataset = s.dataset AND sp.sample_id = s.sample_id
JOIN l ON s.path = l.p JOIN st ON st.file_id = l.file_id
WHERE sp.split = 'train'
GROUP BY sp.dataset, sp.fold, st.channel
"""

# Channel-first float tensors of readable images: element k of channel c, row i,
# column j (k = (c * height + i) * width + j) is the RGB byte / 255 as a float.
_TENSORS = """
rt AS (
  SELECT file_id, height, width, channels, hex(pixels) AS hx FROM scan_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = height * width * channels
),
kt AS (SELECT file_id, height, width, channels, hx, unnest(range(3 * height * width)) AS k FROM rt),
vt AS (
  SELECT file_id, height, width, k,
         CAST(CAST('0x' || substr(hx, 2 * ((k % (height * width)) * channels
              + CASE WHEN channels >= 3 THEN k // (height * width) ELSE 0 END) + 1, 2) AS INTEGER) / 255.0 AS FLOAT) AS x
  FROM kt
)
"""

TO_TENSOR_SQL = "WITH " + _TENSORS + """
SELECT file_id, 3 AS channels, height, width, list(x ORDER BY k) AS "values" FROM vt GROUP BY file_id, height, width
"""

NORMALIZE_SQL = "WITH " + _TENSORS + """
SELECT file_id, 3 AS channels, height, width,
       list(CAST((CAST(x AS DOUBLE) - CAST(0.2 AS DOUBLE)) / CAST(0.25 AS DOUBLE) AS FLOAT) ORDER BY k) AS "values"
FROM vt GROUP BY file_id, height, width
"""

BUILD_SAMPLES_SQL = "WITH " + _TENSORS + """,
s AS (
  SELECT DISTINCT m.sample_id, m.path, c.target FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
l AS (
  SELECT p, file_id FROM (
    SELECT folder || '/' || file_name AS p, file_id,
           row_number() OVER (PARTITION BY folder || '/' || file_name ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM scan_files
  ) WHERE rn = 1
),
t AS (SELECT file_id, height, width, list(x ORDER BY k) AS v FROM vt GROUP BY file_id, height, width)
SELECT s.sample_id, s.target, 3 AS channels, t.height, t.width, t.v AS "values"
FROM s JOIN l ON s.path = l.p JOIN t ON t.file_id = l.file_id
"""

# Every fold's own train and val samples, and every test sample once per fold,
# among samples with a readable image, with the fold's training statistics.
ATTACH_FOLD_STATS_SQL = "WITH sp AS (" + PREPARE_SPLITS_SQL + "), " + _IMAGE_STATS + """,
s AS (
  SELECT DISTINCT m.dataset, m.sample_id, m.path FROM manifest_entries m JOIN class_map c ON m.category = c.category
  WHERE m.path IS NOT NULL
),
l AS (
  SELECT p, file_id FROM (
    SELECT folder || '/' || file_name AS p, file_id,
           row_number() OVER (PARTITION BY folder || '/' || file_name ORDER BY listed_at DESC, file_id DESC) AS rn
    FROM scan_files
  ) WHERE rn = 1
),
ok AS (SELECT s.dataset, s.sample_id, l.file_id FROM s JOIN l ON s.path = l.p JOIN r ON r.file_id = l.file_id),
fs AS (
  SELECT sp.dataset, sp.fold, st.channel, avg(st.mean) AS m, avg(st.std) AS sd
  FROM sp JOIN ok ON sp.dataset = ok.dataset AND sp.sample_id = ok.sample_id JOIN st ON st.file_id = ok.file_id
  WHERE sp.split = 'train' GROUP BY sp.dataset, sp.fold, st.channel
),
fa AS (SELECT dataset, fold, list(m ORDER BY channel) AS mean, list(sd ORDER BY channel) AS std FROM fs GROUP BY dataset, fold),
mem AS (
  SELECT dataset, fold, sample_id, split FROM sp WHERE split <> 'test'
  UNION ALL
  SELECT sp.dataset, f.fold, sp.sample_id, sp.split FROM sp, (SELECT CAST(range AS INTEGER) AS fold FROM range(5)) f
  WHERE sp.split = 'test'
)
SELECT mem.dataset, CAST(mem.fold AS INTEGER) AS fold, mem.sample_id, mem.split, fa.mean, fa.std
FROM mem JOIN ok ON mem.dataset = ok.dataset AND mem.sample_id = ok.sample_id
JOIN fa ON mem.dataset = fa.dataset AND mem.fold = fa.fold
"""

# RGB bytes of readable images, row-major, channels interleaved.
TO_RGB_SQL = """
WITH r AS (
  SELECT file_id, height, width, channels, hex(pixels) AS hx FROM scan_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = height * width * channels
),
k AS (SELECT file_id, height, width, channels, hx, unnest(range(3 * height * width)) AS k FROM r)
SELECT file_id, height, width,
       unhex(string_agg(substr(hx, 2 * ((k // 3) * channels + CASE WHEN channels >= 3 THEN k % 3 ELSE 0 END) + 1, 2), ''
                        ORDER BY k)) AS pixels
FROM k GROUP BY file_id, height, width
"""


def _flip_sql(purpose: str, rows: bool) -> str:
    """Seeded flip of epoch 0, seed 1: the draw is the first eight hex digits of
    md5('<purpose>:1:<file_id>:0') over 2^32; below one half the image is flipped."""
    source = (
        "((CASE WHEN flipped THEN height - 1 - p // width ELSE p // width END) * width + p % width)"
        if rows else
        "((p // width) * width + CASE WHEN flipped THEN width - 1 - p % width ELSE p % width END)"
    )
    return f"""
WITH r AS (
  SELECT file_id, height, width, channels, hex(pixels) AS hx,
         CAST('0x' || substr(md5('{purpose}:1:' || CAST(file_id AS VARCHAR) || ':0'), 1, 8) AS BIGINT) / 4294967296.0 < 0.5
           AS flipped
  FROM scan_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = height * width * channels
),
k AS (SELECT *, unnest(range(channels * height * width)) AS k FROM r),
b AS (SELECT file_id, flipped, height, width, k, k // channels AS p, k % channels AS ch, channels, hx FROM k)
SELECT file_id, flipped, height, width,
       unhex(string_agg(substr(hx, 2 * ({source} * channels + ch) + 1, 2), '' ORDER BY k)) AS pixels
FROM b GROUP BY file_id, flipped, height, width
"""


RANDOM_VERTICAL_FLIP_SQL = _flip_sql("vflip", rows=True)
RANDOM_HORIZONTAL_FLIP_SQL = _flip_sql("hflip", rows=False)

# Logits of fold 0's kept model of the shared run over every readable image of
# its input size: bias[c] + sum of weights[c][k] * (RGB byte / 255, channel first).
SCORE_IMAGES_SQL = "WITH " + _TENSORS + """,
m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_tag, fold ORDER BY saved_at DESC, ckpt_id DESC) AS rn
    FROM model_checkpoints WHERE run_tag = 'r18-aug5-b32-lr1e-4-main' AND fold = 0
  ) WHERE rn = 1
),
cls AS (SELECT CAST(range AS INTEGER) AS c FROM range(64)),
z AS (
  SELECT vt.file_id, cls.c,
         CAST(m.bias[cls.c + 1] AS DOUBLE)
           + sum(CAST(vt.x AS DOUBLE) * CAST(m.weights[cls.c * (3 * vt.height * vt.width) + vt.k + 1] AS DOUBLE)) AS z
  FROM vt JOIN m ON vt.height = m.in_height AND vt.width = m.in_width JOIN cls ON cls.c < m.num_classes
  GROUP BY vt.file_id, cls.c, m.bias
),
lg AS (SELECT file_id, list(z ORDER BY c) AS logits FROM z GROUP BY file_id),
s1 AS (SELECT *, list_max(logits) AS mx FROM lg),
s2 AS (SELECT *, list_transform(logits, lambda x: exp(x - mx)) AS e FROM s1),
s3 AS (SELECT *, list_reduce(e, lambda a, b: a + b) AS den FROM s2)
SELECT file_id, logits, list_transform(e, lambda x: x / den) AS probs,
       CAST(list_position(logits, mx) - 1 AS INTEGER) AS prediction
FROM s3
"""
