"""House sales: feature screening, price modelling and local market analysis."""
