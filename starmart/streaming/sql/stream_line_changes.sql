SELECT l_orderkey AS order_key, l_linenumber AS line_number, change_id, changed_at,
       first_changed_at,
       op = 'D' AS is_deleted, if(is_deleted, NULL, l_quantity) AS quantity,
       if(is_deleted, NULL, l_returnflag) AS return_flag,
       if(is_deleted, NULL, l_linestatus) AS line_status, if(is_deleted, NULL, net) AS net_revenue
FROM winning_line_changes
JOIN (SELECT l_orderkey, l_linenumber, min(changed_at) AS first_changed_at
    FROM line_feed GROUP BY ALL)
    USING (l_orderkey, l_linenumber)
