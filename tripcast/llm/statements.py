"""Reference queries in plain DuckDB SQL over the `documents` and `benchmark` views, used to check results in tests."""

from string import ascii_lowercase, ascii_uppercase

_A_TO_Z = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_A_TO_Z}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
WITH items AS (
  SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark
), windows AS (
  SELECT item_id, size, words[start + 1 : start + size] AS run
  FROM items, unnest(range(len(words) - size + 1)) AS starts(start) WHERE size > 0
), docs AS (
  SELECT doc_id, {_WORDS} AS words FROM documents
), runs AS (
  SELECT doc_id, start, size, words[start + 1 : start + size] AS run
  FROM docs, (SELECT DISTINCT size FROM windows), unnest(range(len(words) - size + 1)) AS starts(start)
), hits AS (
  SELECT doc_id, count(DISTINCT place) AS hit_words, list_sort(list(DISTINCT item_id)) AS item_ids
  FROM runs JOIN windows USING (size, run), unnest(range(start, start + size)) AS places(place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
  sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

LINE_DEDUP = rf"""
WITH lines AS (
  SELECT doc_id, line, place,
    translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_A_TO_Z}) AS key
  FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS split(line, place)
), common AS (
  SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
    AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""
