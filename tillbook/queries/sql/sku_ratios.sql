SELECT link_id, sku_name, count(*) AS total_cnt, avg(fake_trade::INT) AS fake_share,
    avg(trade_done::INT) FILTER (NOT fake_trade) AS done_share,
    avg(high_refund::INT) FILTER (NOT fake_trade) AS high_refund_share,
    sum(profit) FILTER (trade_done AND NOT fake_trade)::DOUBLE
        / nullif(sum(sub_paid) FILTER (trade_done AND NOT fake_trade), 0)::DOUBLE AS margin
FROM profit_detail JOIN lifecycle_flags USING (sub_trade_id, trade_done)
GROUP BY link_id, sku_name
