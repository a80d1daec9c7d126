SELECT * FROM (
    SELECT order_key, line_number, part_key, supplier_key, extended_price, concat_ws(',',
        if(quantity IS NULL OR extended_price IS NULL, 'bad_amount', NULL),
        if(receipt_date < ship_date, 'bad_dates', NULL),
        if(order_key IS NULL OR line_number IS NULL
           OR count(*) OVER (PARTITION BY order_key, line_number) > 1, 'bad_key', NULL),
        if(discount_pct BETWEEN 0 AND 1 AND tax_pct BETWEEN 0 AND 1, NULL, 'bad_rate'),
        if(order_key IN (SELECT o_orderkey FROM src_orders), NULL, 'no_order'),
        if(part_key IN (SELECT p_partkey FROM src_part), NULL, 'no_part'),
        if(supplier_key IN (SELECT s_suppkey FROM src_supplier), NULL, 'no_supplier')) AS reasons
    FROM stg_tpch_lineitems)
WHERE reasons != ''
