-- The fewest edges from each node to every node below it.
WITH RECURSIVE edges AS (
    SELECT DISTINCT parent, node_id AS child
    FROM (SELECT node_id, unnest(parents) AS parent FROM lineage_nodes)
    WHERE parent IN (SELECT node_id FROM lineage_nodes)
), distances(above, below, hops) USING KEY (above, below) AS (
    SELECT parent, child, 1 FROM edges
    UNION ALL
    SELECT DISTINCT d.above, e.child, d.hops + 1
    FROM distances d
    JOIN edges e ON e.parent = d.below
    ANTI JOIN recurring.distances known ON known.above = d.above AND known.below = e.child
)
SELECT * FROM distances
