"""Analysis operators: DataFrame-to-DataFrame functions that can be chained with ``DataFrame.transform``.

A logs DataFrame has one row per line, with ``host`` and ``line`` columns. Operators that reference individual
lines also require a unique ``line_id``. A ratings DataFrame has ``user_id``, ``product_id`` and ``rating``.
"""
