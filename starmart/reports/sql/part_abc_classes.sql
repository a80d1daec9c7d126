WITH parts AS (
    SELECT part_key, coalesce(sum(net_revenue), 0) AS net_revenue
    FROM (SELECT part_key, net_revenue FROM int_lineitem_revenue
          UNION ALL SELECT p_partkey, NULL FROM src_part)
    WHERE part_key IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT part_key, row_number() OVER best AS revenue_rank, sum(net_revenue) OVER best AS so_far,
           sum(net_revenue) OVER () AS total
    FROM parts WHERE net_revenue > 0
    WINDOW best AS (ORDER BY net_revenue DESC, part_key))
SELECT part_key, net_revenue, revenue_rank, so_far / total AS cumulative_share,
       CASE WHEN total IS NULL THEN 'none'
            WHEN so_far - net_revenue < total * 0.80 THEN 'A'
            WHEN so_far - net_revenue < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM parts LEFT JOIN ranked USING (part_key)
