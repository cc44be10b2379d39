"""DataFrame operators: cleaning, features, sampling, encoding, metrics and models."""
