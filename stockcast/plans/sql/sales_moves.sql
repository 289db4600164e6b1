-- The moves that name an order, a customer and a product.
SELECT * FROM {moves} WHERE so IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
