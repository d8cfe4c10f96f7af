"""Labelling, splitting, scaling, MLlib ensembles, metrics and model bundles."""
