-- Finance hierarchy and subregion per bill line, keeping lines without a match.
SELECT s.prior_bill_id, s.prior_line_number, p.fin_group, p.fin_line, p.fin_subline, p.segment, g.subregion
FROM subscriptions s
LEFT JOIN products p ON p.product_id = s.prior_product_id
LEFT JOIN country_map g ON g.country_code = s.prior_country_code
