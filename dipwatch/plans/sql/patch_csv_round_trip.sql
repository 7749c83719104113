-- The patch log with null for every text that marks a missing value.
WITH markers AS (SELECT list(marker) AS missing FROM missing_markers)
SELECT entity_id, CASE WHEN NOT list_contains(missing, COLUMNS('patch_|build_id')) THEN COLUMNS('patch_|build_id') END
FROM patches, markers
