"""Reports on the online shop: its users, products, orders and order items."""
