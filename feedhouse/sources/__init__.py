"""Readers that expose feed files from any source as a :class:`~feedhouse.sources.feed.Feed`.

``inbox`` reads large files from a folder, ``archive`` reads files stored one record per row, and
``uploads`` reads large numbers of small files stored one file per row.
"""
