WITH shares AS (
    SELECT sub_trade_id, link_id, (sub_paid - refund_fee - settle_amount)::DECIMAL(18, 4) AS commission_fee,
        (commission_fee::DECIMAL(30, 4) * 100000000)::HUGEINT AS kept,
        ((sub_paid - refund_fee)::DECIMAL(30, 4) * 10000)::HUGEINT AS net, abs(kept) // net AS whole,
        ((sign(kept) * (whole + (2 * (abs(kept) % net) + whole % 2 > net)::INT))::DECIMAL(20, 0)
            * 0.0001)::DECIMAL(18, 4) AS share
    FROM paid_orders JOIN settlement_totals USING (sub_trade_id)
    WHERE sub_paid > refund_fee
), usual AS (
    SELECT link_id, list_sort(list(share))[(count(*) + 1) // 2] AS usual_share FROM shares GROUP BY link_id
)
SELECT sub_trade_id, link_id, commission_fee, share, usual_share
FROM shares JOIN usual USING (link_id)
WHERE abs(share - usual_share) > 0.02
