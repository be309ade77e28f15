SELECT id::BIGINT AS payment_method_id, label AS payment_method, count(amount) AS n_tickets,
       coalesce(sum(amount), 0)::DECIMAL(30, 2) AS revenue
FROM (VALUES (1, 'Dinheiro'), (2, 'Cartão Débito'), (3, 'Cartão Crédito'), (4, 'PIX'),
             (5, 'App Pagamento')) methods(id, label)
LEFT JOIN (SELECT 1 AS id, amount FROM revenue_fact) USING (id)
GROUP BY 1, 2
