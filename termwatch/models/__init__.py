"""Dropout classifiers: encodings, fitting, scoring, evaluation and explanation."""
