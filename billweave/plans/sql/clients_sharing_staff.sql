WITH staff AS (
    SELECT *, count(*) OVER (PARTITION BY customer_name) AS size
    FROM (SELECT DISTINCT customer_name, employee_name FROM accepted_entries)
), compared AS (
    SELECT a.customer_name, b.customer_name AS other_customer, count(*) AS shared_employees,
           count(*) / (max(a.size + b.size) - count(*)) AS similarity
    FROM staff a JOIN staff b USING (employee_name)
    WHERE a.customer_name <> b.customer_name GROUP BY ALL
)
SELECT customer_name,
       (row_number() OVER (PARTITION BY customer_name ORDER BY similarity DESC, other_customer))::INT
           AS similarity_rank,
       other_customer, shared_employees, similarity
FROM compared
QUALIFY similarity_rank <= 5
