"""Models that predict missing catalog data.

Model parameters are counts per word, genre or genre pair. They grow with the catalog, so they are
kept in distributed tables, fitted with aggregations and applied with joins. Scores are summed in
fixed-point arithmetic so that results do not depend on partitioning.
"""
