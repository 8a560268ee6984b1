"""Tree models for binary classification.

Single trees (``cart``, ``conditional``) evaluate a split at every distinct value and are stored as DataFrames,
since the size of a fully grown tree scales with the data. Ensembles (``forest``, ``boosting``) split on binned
values. Up to a fixed depth, their size is known in advance and they are stored as arrays; the deeper levels
of a forest are stored in a DataFrame (``branches``).
"""
