"""Query plan helpers for truncating lineage, avoiding recomputation and handling data skew."""
