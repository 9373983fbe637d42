"""A layered Spark warehouse that loads landing files into raw tables, staging tables and marts."""

__version__ = "0.1.0"
