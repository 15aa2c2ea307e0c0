-- Sites without a sale in March 2011.
SELECT site_id, name AS site_name, location FROM marketing_site
WHERE site_id NOT IN (SELECT site_id FROM sales_history
                      WHERE sale_date >= DATE '2011-03-01' AND sale_date < DATE '2011-04-01' AND site_id IS NOT NULL)
