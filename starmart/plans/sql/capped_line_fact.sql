-- The line fact with 0.08 in place of any higher discount.
SELECT * EXCLUDE (net)
       REPLACE (net AS net_revenue, (net * (1 + tax_pct))::DECIMAL(38, 6) AS gross_revenue)
FROM (
    SELECT *, if(discount_pct > 0.08, extended_price * 0.92, net_revenue)::DECIMAL(26, 4) AS net
    FROM fct_order_line_items)
