"""DuckDB reference queries for the text jobs that produce exact results."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL SELECT false, doc_id, text FROM documents),
split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
words AS (
  SELECT is_item, id, least(len(words), 10) AS width, len(words) AS size,
    unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM split),
runs AS (
  SELECT *, list(word) OVER (
    PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
  FROM words),
windows AS (SELECT id, width, run FROM runs WHERE is_item AND len(run) = width),
probes AS (
  SELECT id, place, run[:widths.width] AS run
  FROM runs, (SELECT DISTINCT width FROM windows) AS widths
  WHERE NOT is_item),
hits AS (
  SELECT probes.id, windows.id::VARCHAR AS item, unnest(range(place, place + width)) AS place
  FROM probes JOIN windows USING (run))
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
  count(DISTINCT item) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
  count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT asked.vec_id AS query_id, found.vec_id,
    list_inner_product(asked.vector, found.vector)::BIGINT AS score
  FROM vectors AS asked JOIN vectors AS found ON asked.vec_id != found.vec_id
  WHERE asked.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
  vec_id, score
FROM scores
QUALIFY rank <= 20
"""

FILL_IN_MIDDLE = r"""
WITH split AS (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines,
    len(lines) AS n, sha256(concat('7:', doc_id)) AS digest
  FROM documents),
drawn AS (
  SELECT *, [('0x' || digest[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h FROM split),
cut AS (
  SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
    greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
    concat(array_to_string(lines[1 : low], '')) AS head,
    concat(array_to_string(lines[low + 1 : high], '')) AS middle,
    concat(array_to_string(lines[high + 1 : n], '')) AS tail,
    CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
      WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
  if(form = 'plain', NULL, length(middle)) AS middle_chars,
  sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
    WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
    ELSE whole END) AS output_sha256,
  sha256(whole) AS restored_sha256
FROM cut
"""
