"""DuckDB statement of the export member choice, used to cross-check the Spark plan."""

SELECT_EXPORT_MEMBERS_SQL = """
WITH c AS (
  SELECT export_id, user_id,
    CASE WHEN member_names IS NULL THEN 'export.xml'
         WHEN list_contains(member_names, 'export.xml') THEN 'export.xml'
         WHEN list_contains(member_names, 'apple_health_export/export.xml') THEN 'apple_health_export/export.xml' END AS member,
    CASE WHEN member_names IS NULL THEN 'xml'
         WHEN list_contains(member_names, 'export.xml') OR list_contains(member_names, 'apple_health_export/export.xml')
           THEN 'zip' ELSE 'no_export' END AS status
  FROM export_files
)
SELECT export_id, user_id, member, status,
  CASE WHEN status = 'zip' THEN true
       WHEN status = 'xml' THEN NOT EXISTS (SELECT 1 FROM c z WHERE z.user_id = c.user_id AND z.status = 'zip')
       ELSE false END AS used
FROM c
"""
