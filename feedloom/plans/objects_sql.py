"""File-store jobs written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

_LINKS = """
latest_link AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path
                                     ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM disk_links) WHERE rn = 1
),
valid AS (
    SELECT request_id, body FROM latest_link
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
fields AS (
    SELECT request_id,
           CASE WHEN json_type(body, '$.href') = 'VARCHAR' THEN body ->> '$.href' END AS href,
           CASE WHEN json_type(body, '$.error') = 'VARCHAR' THEN body ->> '$.error' END AS error
    FROM valid
),
resolved AS (
    SELECT p.path, l.http_status AS status_code,
           CASE WHEN l.http_status = 200 THEN f.href END AS href, f.error
    FROM (SELECT DISTINCT path FROM disk_paths) p
    LEFT JOIN latest_link l ON l.path = p.path
    LEFT JOIN fields f ON f.request_id = l.request_id
),
latest_download AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY href
                                     ORDER BY requested_at DESC, request_id DESC) AS rn,
               count(*) OVER (PARTITION BY href) AS attempts
        FROM disk_downloads) WHERE rn = 1
),
outcomes AS (
    SELECT r.path, r.status_code AS link_status, r.href, d.http_status AS download_status,
           d.content
    FROM resolved r LEFT JOIN latest_download d ON d.href = r.href
)"""

# Every manifest path with its latest link response.
RESOLVE_OBJECT_LINKS_SQL = "WITH " + _LINKS + """
SELECT path, status_code, href, error FROM resolved"""

# Outcome of the latest download of every link.
FETCH_OBJECTS_SQL = "WITH " + _LINKS + """
SELECT href, http_status AS status_code, attempts, CAST(octet_length(content) AS BIGINT) AS length,
       CASE WHEN content IS NOT NULL THEN sha256(content) END AS sha256
FROM latest_download"""

# Stored objects: paths whose link and download both succeeded.
OBJECT_FETCH_SQL = "WITH " + _LINKS + """
SELECT path, coalesce(content, ''::BLOB) AS content,
       CAST(octet_length(coalesce(content, ''::BLOB)) AS BIGINT) AS length,
       sha256(coalesce(content, ''::BLOB)) AS sha256
FROM outcomes
WHERE link_status = 200 AND href IS NOT NULL AND download_status = 200"""

# Paths that could not be stored, with the failing stage and its status.
OBJECT_FAILURES_SQL = "WITH " + _LINKS + """
SELECT path,
       CASE WHEN coalesce(link_status = 200 AND href IS NOT NULL, false) THEN 'download'
            ELSE 'link' END AS stage,
       CAST(CASE WHEN coalesce(link_status = 200 AND href IS NOT NULL, false)
                 THEN download_status ELSE link_status END AS INTEGER) AS status_code
FROM outcomes
WHERE NOT coalesce(link_status = 200 AND href IS NOT NULL, false)
   OR NOT coalesce(download_status = 200, false)"""
