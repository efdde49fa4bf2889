"""Reference SQL (DuckDB dialect) stating what the text jobs return."""

# Unicode white space plus U+001C..U+001F (not the byte-order mark or zero-width space).
WS = "[\\t\\n\\x0b\\f\\r\\x{85}\\x{1C}-\\x{1F}\\p{Z}]"

DOCS_CTE = f"""
docs AS (
  SELECT path AS doc, regexp_replace(content, '\\r\\n?', chr(10), 'g') AS text FROM corpus_files
),
normalized AS (
  SELECT doc, replace(regexp_replace(text, '^{WS}+|{WS}+$', '', 'g'), chr(10), ' ') AS text FROM docs
),
chars AS (
  SELECT doc, unnest(string_split(text, '')) AS ch, unnest(generate_series(1, length(text))) AS pos
  FROM normalized WHERE length(text) > 0
),
vocab AS (SELECT ch, CAST(row_number() OVER (ORDER BY ch) - 1 AS BIGINT) AS id FROM (SELECT DISTINCT ch FROM chars)),
encoded AS (
  SELECT n.doc, coalesce(e.ids, []::BIGINT[]) AS ids FROM normalized n LEFT JOIN (
    SELECT c.doc, list(v.id ORDER BY c.pos) AS ids FROM chars c JOIN vocab v USING (ch) GROUP BY c.doc) e
  USING (doc)
),
placed AS (
  SELECT doc, ids, len(ids) AS n,
         coalesce(sum(len(ids)) OVER (ORDER BY doc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         CAST(floor(0.9e0 * (SELECT sum(len(ids)) FROM encoded)) AS BIGINT) AS cut
  FROM encoded
),
split AS (
  SELECT doc, ids, n, greatest(0, least(n, cut - before)) AS k FROM placed
)"""

SCAN_SQL = "SELECT path AS doc, regexp_replace(content, '\\r\\n?', chr(10), 'g') AS text, " \
           "CAST(length(regexp_replace(content, '\\r\\n?', chr(10), 'g')) AS BIGINT) AS n_chars FROM corpus_files"

NORMALIZE_SQL = f"WITH {DOCS_CTE} SELECT doc, text FROM normalized"

VOCAB_SQL = f"WITH {DOCS_CTE} SELECT ch, id FROM vocab"

ENCODE_SQL = f"WITH {DOCS_CTE} SELECT doc, CAST(len(ids) AS BIGINT) AS n_ids, ids FROM encoded"

DECODE_SQL = NORMALIZE_SQL

SPLIT_SQL = (f"WITH {DOCS_CTE} SELECT doc, coalesce(list_slice(ids, 1, k), []::BIGINT[]) AS train_ids, "
             "coalesce(list_slice(ids, k + 1, n), []::BIGINT[]) AS val_ids FROM split")

PREP_SQL = f"""WITH {DOCS_CTE}
SELECT doc, 'train' AS split, list_slice(ids, 1, k) AS ids FROM split WHERE k > 0
UNION ALL
SELECT doc, 'val' AS split, list_slice(ids, k + 1, n) AS ids FROM split WHERE n - k > 0"""

DATASET_FIRST_SQL = f"""WITH {DOCS_CTE}
SELECT doc, 'train' AS split, text FROM normalized
WHERE CAST(('0x' || substr(md5(doc), 1, 2)) AS INTEGER) >= 52
ORDER BY doc LIMIT 1"""

# corpus_stats: per document, characters and lines of the text as read, distinct
# characters of the normalised text, the corpus vocabulary size and the share used.
CORPUS_STATS_SQL = f"""WITH {DOCS_CTE},
doc_chars AS (SELECT doc, count(DISTINCT ch) AS k FROM chars GROUP BY doc)
SELECT d.doc, CAST(length(d.text) AS BIGINT) AS n_chars,
       CAST(CASE WHEN d.text = '' THEN 0
                 ELSE len(string_split(d.text, chr(10))) - CASE WHEN suffix(d.text, chr(10)) THEN 1 ELSE 0 END
            END AS BIGINT) AS n_lines,
       CAST(coalesce(c.k, 0) AS BIGINT) AS distinct_chars,
       (SELECT count(*) FROM vocab) AS vocab_size,
       CASE WHEN (SELECT count(*) FROM vocab) = 0 THEN NULL
            ELSE coalesce(c.k, 0) / (SELECT count(*) FROM vocab) END AS vocab_share
FROM docs d LEFT JOIN doc_chars c USING (doc)"""

# Next-character baseline: counts of the training pairs, one added to each, score both splits.
CHAR_BASELINE_SQL = PREP_SQL.replace(f"WITH {DOCS_CTE}", f"WITH {DOCS_CTE}, prepared AS (") + """),
pairs AS (
  SELECT split, unnest(list_slice(ids, 1, len(ids) - 1)) AS a, unnest(list_slice(ids, 2, len(ids))) AS b
  FROM prepared WHERE len(ids) > 1
),
seen AS (SELECT a, b, count(*) AS n FROM pairs WHERE split = 'train' GROUP BY a, b),
starts AS (SELECT a, sum(n) AS total FROM seen GROUP BY a),
scored AS (
  SELECT split, n, -ln((coalesce(n, 0) + 1) / (coalesce(total, 0) + (SELECT count(*) FROM vocab))) AS loss
  FROM pairs LEFT JOIN seen USING (a, b) LEFT JOIN starts USING (a)
)
SELECT s.split, count(scored.split) AS pairs, count(scored.split) FILTER (WHERE n IS NULL) AS unseen,
       avg(loss) AS loss, exp(avg(loss)) AS perplexity
FROM (VALUES ('train'), ('val')) s(split) LEFT JOIN scored USING (split) GROUP BY s.split"""
