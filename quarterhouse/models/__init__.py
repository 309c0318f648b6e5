"""Machine learning models. Each returns its predictions alongside the observed values."""
