"""Query plan patterns that handle key skew in ordered, iterative and pairwise computations."""
