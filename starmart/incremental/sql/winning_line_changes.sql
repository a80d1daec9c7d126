SELECT *, (l_extendedprice::DECIMAL(20, 2) * (1 - l_discount))::DECIMAL(26, 4) AS net,
       (net * (1 + l_tax))::DECIMAL(38, 6) AS gross
FROM line_feed
QUALIFY row_number() OVER (
    PARTITION BY l_orderkey, l_linenumber ORDER BY changed_at DESC, change_id DESC) = 1
