"""DuckDB SQL reference implementations of three queries, used to validate the operators independently."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_SQL = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
),
phrases AS (
    SELECT row_no, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
),
hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT *, unnest(range(start, start + width)) AS word_no FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

REPEATED_LINES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
),
keyed AS (
    SELECT *, regexp_replace({_LOWER_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM docs)
),
judged AS (
    SELECT *, coalesce(length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key), false) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

# Convert hex to Base32 with an inline alphabet. Every five hex digits encode four Base32 characters.
_BASE32_SQL = " || ".join(
    f"'{ascii_uppercase}234567'[(('0x' || substr(digits, {first}, 5))::INTEGER >> {shift}) % 32 + 1]"
    for first in range(1, 40, 5)
    for shift in (15, 10, 5, 0)
)

ARCHIVED_PAGES = f"""
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digits FROM pages),
firsts AS (
    SELECT *, first((page_id, url)) OVER (PARTITION BY payload ORDER BY page_id, url NULLS FIRST) AS original,
        (page_id, url) IS DISTINCT FROM original AS revisits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, {_BASE32_SQL} AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type, if(revisits, original[1], NULL) AS refers_to,
    true AS is_complete
FROM firsts
"""
