"""Reports on the warehouse tables, implemented as DataFrame transformations.

Unless documented otherwise, ``events``, ``orders`` and ``customers`` are the silver tables and
``landed`` is a bronze table. Some reports scan their input twice, so pass materialized tables.
"""
