"""A linear support vector classifier on TF-IDF features, trained in distributed passes over the samples.

The objective is half the squared L2 norm of the coefficients, including the intercept, plus `cost` times the sum
of squared hinge losses. Spark ML's `LinearSVC` uses the standard hinge loss and an unregularised intercept, which
gives different labels near the decision boundary, and it needs the whole vocabulary in memory.
"""

__all__ = []
