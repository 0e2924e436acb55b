"""Sales and stock reports over the order lines and the out-of-stock history."""
