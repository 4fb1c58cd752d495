"""Prediction models: nearest neighbors, boosted trees, their ensemble, and benchmarks to evaluate them."""
