SELECT * FROM src_supplier AS staged (
    supplier_key, supplier_name, supplier_address, nation_key, supplier_phone, account_balance,
    supplier_comment)
