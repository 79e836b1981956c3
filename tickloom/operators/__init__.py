"""Analytics implemented as DataFrame transformations.

Unless documented otherwise, ``ticks`` are valid ticks with ``tick_id``, ``symbol``, ``price``
and ``event_time``, and ``scores`` are rows with ``event_time``, ``symbol``, ``window_name`` and
``zscore_price``.
"""
