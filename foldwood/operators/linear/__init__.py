"""Sparse, multiclass, per-group and per-fold logistic regression."""
