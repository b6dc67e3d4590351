"""Reference SQL (DuckDB dialect) for the file jobs that need no header parsing."""

from __future__ import annotations

AUDIO_SCAN_SQL = """
SELECT path AS recording_id,
       CASE WHEN suffix(path, '.wav') THEN 'wav' WHEN suffix(path, '.mp3') THEN 'mp3' END AS reader,
       suffix(path, '.wav') OR suffix(path, '.mp3') AS accepted, length AS bytes
FROM audio_files WHERE length > 0
"""

DUPLICATE_AUDIO_CONTENT_SQL = """
WITH g AS (SELECT content, min(path) AS keeper, count(*) AS copies FROM audio_files WHERE length > 0
           GROUP BY content HAVING count(*) >= 2)
SELECT a.path AS recording_id, g.keeper, g.copies FROM audio_files a JOIN g ON a.content = g.content
WHERE a.length > 0
"""
