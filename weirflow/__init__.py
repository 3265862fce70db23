"""Incremental data pipelines on plain Apache Spark.

``functions``, ``sources``, ``operators`` and ``streaming`` are reusable building blocks. ``plans``
combines them into pipelines for ledger layers, payment totals, stream enrichment, stream monitoring and CDC.
"""

from weirflow.session import register_module_by_value

__version__ = "0.1.0"

register_module_by_value(__name__)
