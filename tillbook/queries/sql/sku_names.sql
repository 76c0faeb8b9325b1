SELECT sub_trade_id, sku_attrs, sku_name, sku_name_v2 FROM named_rows
