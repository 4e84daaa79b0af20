"""Reports, audits and cleanup for the loaded ``artist``, ``genre`` and ``genre_artist`` tables.

All three tables grow, so nothing here forces a broadcast. Links may be heavily skewed toward one
genre: joins on genre are written so that adaptive query execution (AQE) can split skewed
partitions, and distinct counts are shuffled by (group, artist) rather than by group.
"""
