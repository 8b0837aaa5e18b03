-- uses: lineage_distances
WITH declared AS (SELECT DISTINCT node_id, unnest(parents) AS parent FROM lineage_nodes)
SELECT above AS node_id, 'cycle' AS problem, NULL AS parent_id FROM lineage_distances WHERE above = below
UNION ALL
SELECT node_id, 'unused', NULL
FROM lineage_nodes n
WHERE layer NOT IN ('marts', 'snapshot') AND NOT EXISTS (FROM declared WHERE parent = n.node_id)
UNION ALL
SELECT node_id, 'missing_parent', parent FROM declared WHERE parent NOT IN (SELECT node_id FROM lineage_nodes)
