-- uses: lineage_reachability
SELECT n.node_id, layer, materialized_as, is_modified, if(is_modified, 0, min(r.hops)) AS hops
FROM lineage_nodes n
LEFT JOIN lineage_reachability r ON r.node_id = n.node_id AND r.direction = 'downstream'
WHERE materialized_as NOT IN ('source', 'ephemeral') AND (is_modified OR r.node_id IS NOT NULL)
GROUP BY n.node_id, layer, materialized_as, is_modified
