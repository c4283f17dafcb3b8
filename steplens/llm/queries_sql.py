"""DuckDB SQL that states the results of the exact corpus queries by brute force. The tests compare the two."""

LINE_DEDUP = r"""
    WITH lines AS (
        SELECT doc_id, unnest(list) AS line, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents)
    ),
    bodies AS (
        SELECT doc_id, place, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS body FROM lines
    ),
    windows AS (
        SELECT doc_id, place, lead(place, 2) OVER later AS last_place,
            [body, lead(body) OVER later, lead(body, 2) OVER later] AS content
        FROM bodies WHERE body != '' WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    ),
    removed AS (
        SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone
        FROM (
            SELECT * FROM windows WHERE last_place IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
        )
    )
    SELECT doc_id, count(line) AS n_lines, count(gone) AS n_removed_lines,
        CASE WHEN count(line) > 0 THEN
            coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') END AS text
    FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id"""

SUBSTRING_DEDUP = r"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
    ),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER onward AS content
        FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY place + 34 <= n_words
    ),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place, true AS gone
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1)
    )
    SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id"""

URL_FILTER = """
    WITH rules (verdict, host, path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
            ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    ),
    urls AS (
        SELECT page_id,
            translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
