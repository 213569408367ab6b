SELECT *, (sales >= 20)::INT AS performer FROM sales_target
