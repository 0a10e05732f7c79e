"""DataFrame operators: parsing and classifying lines, totals, ranking and top-N cuts, sketches.

- ``parse``: ``classify_lines``, ``parse_page_views`` (strict or lenient), ``main_projects``.
- ``totals``: ``page_totals``, ``language_totals``, ``with_avg_hits``.
- ``ranking``: ``keep_top_distinct``, ``keep_top_distinct_per_group``, ``with_position``,
  ``order_pages``, ``rank_pages``, ``rank_languages``.
- ``heavy``: mergeable Misra-Gries heavy hitters.
"""
