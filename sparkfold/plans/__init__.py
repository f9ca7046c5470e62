"""The reports, one module per subject area.

``plays`` and ``dimensions`` (music mart), ``subscriptions``, ``retail``, ``tpch``
(customers and orders from pipe files), ``mart_exports`` (spool and zone loads),
``transit``, ``taxi`` and ``words``. Each report is a function of (spark, folder) and,
for reuse over any DataFrame, a function of its input DataFrames.
"""
