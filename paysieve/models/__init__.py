"""Train, tune, save and explain fraud classifiers built on Spark ML estimators."""
