WITH p AS (SELECT customer_name, 1 AS seen, count(DISTINCT project_name) AS total FROM projects GROUP BY ALL),
     i AS (SELECT customer_name, 1 AS seen, sum(amount) AS total FROM finite_invoices GROUP BY ALL),
     e AS (SELECT customer_name, 1 AS seen, sum(amount) AS total FROM finite_expenses GROUP BY ALL),
     t AS (SELECT customer_name, 1 AS seen, sum(hours) FILTER (isfinite(hours)) AS total
           FROM cleaned_entries GROUP BY ALL)
SELECT customer_name, list_count([p.seen, i.seen, e.seen, t.seen]) AS feed_count,
       coalesce(p.total, 0) AS project_count, coalesce(i.total, 0) AS total_billed,
       coalesce(e.total, 0) AS total_spent, coalesce(t.total, 0) AS total_hours,
       total_billed - total_spent AS net_amount,
       if(total_hours > 0.000001, net_amount / total_hours, NULL) AS net_per_hour
FROM p FULL JOIN i USING (customer_name) FULL JOIN e USING (customer_name) FULL JOIN t USING (customer_name)
WHERE customer_name IS NOT NULL
