-- Here and elsewhere: taking half a cent off a tie above an even cent turns round() into half-to-even.
SELECT debit_count, round(exact - if(abs(exact) % 0.02 = 0.005, exact % 0.02, 0), 2)::DECIMAL(18, 2) AS ad_charge
FROM (SELECT count(amount) AS debit_count, coalesce(sum(amount), 0) AS exact FROM ad_charges WHERE payment_type = '扣款')
