"""An e-commerce warehouse on Spark: raw bronze tables, deduplicated silver tables, gold marts."""

__version__ = "0.1.0"
