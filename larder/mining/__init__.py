"""Market basket analysis: product pairs, itemsets and the co-purchase graph."""
