WITH RECURSIVE adjacent(from_label, from_name, to_label, to_name) AS (
    SELECT 'Employee', employee_name, 'Customer', customer_name FROM accepted_entries
    UNION SELECT 'Customer', customer_name, 'Employee', employee_name FROM accepted_entries
), top_client AS (
    SELECT customer_name FROM finite_invoices SEMI JOIN accepted_entries USING (customer_name)
    WHERE amount IS NOT NULL GROUP BY customer_name
    ORDER BY round(sum(amount), 2) DESC, customer_name LIMIT 1
), reached(node_label, node_name, hops, via_name) USING KEY (node_label, node_name) AS (
    SELECT 'Customer', customer_name, 0, NULL::VARCHAR FROM top_client
    UNION ALL
    SELECT to_label, to_name, min(reached.hops) + 1, min(from_name)
    FROM reached JOIN adjacent ON from_label = reached.node_label AND from_name = reached.node_name
    ANTI JOIN recurring.reached known ON known.node_label = to_label AND known.node_name = to_name
    GROUP BY to_label, to_name
)
SELECT * FROM reached
