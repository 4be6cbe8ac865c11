"""DataFrame transformations.

Unless documented otherwise, ``orders`` and ``products`` are the cleaned tables (see ``cleaning``), and
``orders`` and ``items`` may contain exact duplicate rows.
"""
