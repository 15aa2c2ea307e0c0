-- Every site when March 2011 has no sale at all, otherwise none.
SELECT site_id, location FROM marketing_site
WHERE NOT EXISTS (SELECT 1 FROM sales_history WHERE sale_date >= DATE '2011-03-01' AND sale_date < DATE '2011-04-01')
