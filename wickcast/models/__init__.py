"""Hyperparameters, training and scoring for the three classifiers.

* ``fitting`` fits on pooled samples: trees with MLlib (``ensembles``), the rest with ``newton``.
* ``per_series`` fits one model per series, in parallel.
* ``scoring`` applies fitted models, and ``bundles`` saves and loads them.
"""
