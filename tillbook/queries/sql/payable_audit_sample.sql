WITH summed AS (
    SELECT sub_trade_id, fac_name, fac_payment,
        (sum(fac_payment) OVER (PARTITION BY fac_name ORDER BY sub_trade_id))::DECIMAL(18, 4) AS running_total,
        sum(fac_payment) OVER (PARTITION BY fac_name) AS whole
    FROM factory_payments
    WHERE fac_payment > 0
), hit AS (
    SELECT *
    FROM (SELECT *, unnest(range(1, 100, 2))::INT AS point FROM summed)
    WHERE 100 * running_total::DECIMAL(30, 4) >= point * whole
    QUALIFY row_number() OVER (PARTITION BY fac_name, point ORDER BY sub_trade_id) = 1
)
SELECT sub_trade_id, fac_name, fac_payment, running_total, count(*)::INT AS hits FROM hit GROUP BY ALL
