"""Column expressions: text, stemming, keys, labels and votes."""
