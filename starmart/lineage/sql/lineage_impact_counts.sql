-- uses: lineage_distances
SELECT *, downstream_count = 0 AS is_leaf
FROM (SELECT node_id, layer,
             (SELECT count(*) FROM lineage_distances WHERE below = node_id) AS upstream_count,
             (SELECT count(*) FROM lineage_distances WHERE above = node_id) AS downstream_count
      FROM lineage_nodes)
