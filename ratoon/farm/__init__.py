"""Field work reporting: planned and executed work per cell, and data quality checks.

A *work order* is a planned field job, an *entry* records one execution of it, and an entry's *lines* give the
area worked on each *cell*. The denormalized ``work_order_view`` repeats the plan columns (``*_os``) alongside the
execution columns (``*_lanc``), so its areas are not additive across rows.
"""
