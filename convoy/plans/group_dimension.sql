-- Allow-listed groups: tags whose exact name is on the default allow-list.
SELECT id AS parentTagId, name AS parentTagName FROM org_tags WHERE name IN ('FLT-01', 'FLT-02', 'FLT-03', 'FLT-05', 'FLT-08', 'FLT-10')
