SELECT period, link_id, sku_name, count(*) AS total_cnt, count(*) FILTER (NOT fake_trade) AS real_cnt,
    count(*) FILTER (trade_done) AS done_cnt, coalesce(sum(d.profit), 0)::DECIMAL(18, 2) AS profit,
    count(*) FILTER (high_refund) AS high_refund_cnt, count(*) FILTER (trade_done AND NOT fake_trade) AS real_done_cnt,
    coalesce(sum(d.profit) FILTER (NOT fake_trade), 0)::DECIMAL(18, 2) AS real_profit,
    count(*) FILTER (high_refund AND NOT fake_trade) AS real_high_refund_cnt
FROM profit_detail d JOIN lifecycle_flags USING (sub_trade_id, trade_done) JOIN season_days USING (order_date)
GROUP BY period, link_id, sku_name
