-- Costed sub-orders with their postage and payable.
SELECT c.*, post_fee, fac_payment FROM costed_orders c JOIN factory_payments USING (sub_trade_id)
