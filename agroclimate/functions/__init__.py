"""Column expressions: parsing of raw lines, key normalisation, labels and JSON."""
