"""Relational operators built from Spark primitives for work the queries share:
exact order statistics per group without sorting a whole group in one task,
nearest neighbours on a spatial grid, and k-means refinement.
"""
