-- Reporting subline by product line.
SELECT product_id, fin_line,
       CASE WHEN fin_line = 'Office Apps' THEN coalesce(nullif(trim(replace(forecast_group, 'Office Apps', '')), ''), fin_subline)
            WHEN fin_line = 'Websites and Marketing' THEN 'Website Paid'
            ELSE fin_subline END AS reporting_subline
FROM products
