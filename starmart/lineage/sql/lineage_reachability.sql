-- uses: lineage_distances
SELECT *
FROM (SELECT above AS seed_id, 'downstream' AS direction, below AS node_id, hops FROM lineage_distances
      UNION ALL
      SELECT below, 'upstream', above, hops FROM lineage_distances)
WHERE seed_id IN (SELECT node_id FROM lineage_nodes WHERE is_modified)
