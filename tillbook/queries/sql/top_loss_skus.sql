SELECT fac_name, (row_number() OVER (PARTITION BY fac_name ORDER BY loss, link_id, sku_name))::INT AS loss_rank,
    * EXCLUDE (fac_name)
FROM (
    SELECT fac_name, link_id, sku_name, sum(profit) FILTER (profit < 0)::DECIMAL(18, 2) AS loss,
        count(*) FILTER (profit < 0) AS loss_count, sum(profit)::DECIMAL(18, 2) AS net_profit, count(*) AS done_count
    FROM profit_detail
    WHERE trade_done AND NOT fake_trade
    GROUP BY ALL
)
WHERE loss_count > 0
QUALIFY loss_rank <= 10
