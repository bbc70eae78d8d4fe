"""The featurize, split, train and evaluate stages. Each reads the saved output of the previous stage."""
