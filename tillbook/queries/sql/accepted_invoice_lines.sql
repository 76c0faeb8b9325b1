SELECT DISTINCT * FROM factory_invoices
WHERE fac_name IS NOT NULL AND express_no IS NOT NULL AND charge_type IS NOT NULL AND amount IS NOT NULL
    AND (charge_type != 'goods' OR (sku_name IS NOT NULL AND quantity IS NOT NULL))
