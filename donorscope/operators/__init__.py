"""Domain-free DataFrame operators: gap filling, binning, ranking, top-n and trailing windows."""
