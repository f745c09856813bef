"""Statistics, principal components and linear classifiers over groups of patient embeddings."""
